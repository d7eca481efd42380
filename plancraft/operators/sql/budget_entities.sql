-- Entities (cost-center code before the first '-') present in each budget, with line counts.
SELECT l.budget_header_id, split_part(cc.cost_center_code, '-', 1) AS entity_code, CAST(COUNT(*) AS BIGINT) AS line_count
FROM budget_line_item l JOIN cost_center cc ON cc.cost_center_id = l.cost_center_id
GROUP BY ALL
