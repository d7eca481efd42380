-- One version table: each version of a cost center closes when the next one opens.
WITH v AS (
    SELECT *, 0 AS src FROM cost_center UNION ALL BY NAME SELECT *, 1 AS src FROM cost_center_history
), d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cost_center_id, valid_from ORDER BY src) AS rn FROM v) WHERE rn = 1
)
SELECT cost_center_id, valid_from,
       COALESCE(lead(valid_from) OVER w, valid_to) AS valid_to,
       cost_center_code, cost_center_name, parent_cost_center_id, is_active, allocation_weight,
       lead(valid_from) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY cost_center_id ORDER BY valid_from)
