-- Active cost centers as recorded at 2025-06-30 00:00, from current rows and history.
WITH v AS (
    SELECT *, 0 AS src FROM cost_center UNION ALL BY NAME SELECT *, 1 AS src FROM cost_center_history
), f AS (
    SELECT *, row_number() OVER (PARTITION BY cost_center_id ORDER BY src, valid_from DESC) AS rn FROM v
    WHERE valid_from <= TIMESTAMP '2025-06-30 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00' < valid_to
)
SELECT cost_center_id, cost_center_code, cost_center_name, parent_cost_center_id, allocation_weight, 'CURRENT' AS version_tag
FROM f WHERE rn = 1 AND is_active
