-- Count, total, minimum and maximum final amount per budget and cost center, and per budget.
WITH f AS (SELECT budget_header_id, cost_center_id, CAST(original_amount + adjusted_amount AS DECIMAL(19,4)) AS f FROM budget_line_item)
SELECT budget_header_id, cost_center_id, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(f) AS DECIMAL(19,4)) AS total_amount,
       MIN(f) AS min_amount, MAX(f) AS max_amount
FROM f GROUP BY budget_header_id, cost_center_id
UNION ALL
SELECT budget_header_id, NULL, CAST(COUNT(*) AS BIGINT), CAST(SUM(f) AS DECIMAL(19,4)), MIN(f), MAX(f)
FROM f GROUP BY budget_header_id
