-- Cost centers below center 1 as of the end of 2025, inactive ones included, with their share of the parent's drivers.
WITH RECURSIVE node AS (
    SELECT * FROM cost_center WHERE effective_from_date <= DATE '2025-12-31' AND (effective_to_date IS NULL OR effective_to_date >= DATE '2025-12-31')
), walk AS (
    SELECT cost_center_id, parent_cost_center_id, 0 AS level, [cost_center_id] AS seen FROM node WHERE cost_center_id = 1
    UNION ALL
    SELECT n.cost_center_id, n.parent_cost_center_id, w.level + 1, list_append(w.seen, n.cost_center_id)
    FROM walk w JOIN node n ON n.parent_cost_center_id = w.cost_center_id
    WHERE w.level < 10 AND NOT list_contains(w.seen, n.cost_center_id)
), total AS (
    SELECT l.fiscal_period_id, l.cost_center_id, a.account_type, sum(l.original_amount + l.adjusted_amount) AS amount
    FROM budget_line_item l JOIN gl_account a USING (gl_account_id) WHERE a.account_type IN ('R', 'X') GROUP BY ALL
), family AS (
    SELECT cost_center_id AS source, cost_center_id FROM cost_center
    UNION ALL SELECT parent_cost_center_id, cost_center_id FROM cost_center WHERE parent_cost_center_id IS NOT NULL
), whole AS (
    SELECT source, fiscal_period_id, account_type, sum(amount) AS amount FROM family JOIN total USING (cost_center_id) GROUP BY ALL
), child AS (
    SELECT parent_cost_center_id AS source, sum(allocation_weight) AS weight, count(*) AS n FROM cost_center WHERE is_active GROUP BY ALL
)
SELECT w.cost_center_id, p.fiscal_period_id, w.parent_cost_center_id, w.level,
       CAST(coalesce(round(CASE WHEN c.is_active THEN CAST(c.allocation_weight AS DOUBLE) / nullif(k.weight, 0) END, 10), 0) AS DECIMAL(18,10)),
       CAST(coalesce(round(CAST(r.amount AS DOUBLE) / nullif(rs.amount, 0), 10), 0) AS DECIMAL(18,10)),
       CAST(coalesce(round(CAST(x.amount AS DOUBLE) / nullif(xs.amount, 0), 10), 0) AS DECIMAL(18,10)),
       CAST(coalesce(round(1.0::DOUBLE / nullif(k.n, 0), 10), 0) AS DECIMAL(18,10))
FROM walk w CROSS JOIN fiscal_period p JOIN cost_center c USING (cost_center_id)
LEFT JOIN child k ON k.source = w.parent_cost_center_id
LEFT JOIN total r ON r.cost_center_id = w.cost_center_id AND r.fiscal_period_id = p.fiscal_period_id AND r.account_type = 'R'
LEFT JOIN total x ON x.cost_center_id = w.cost_center_id AND x.fiscal_period_id = p.fiscal_period_id AND x.account_type = 'X'
LEFT JOIN whole rs ON rs.source = w.parent_cost_center_id AND rs.fiscal_period_id = p.fiscal_period_id AND rs.account_type = 'R'
LEFT JOIN whole xs ON xs.source = w.parent_cost_center_id AND xs.fiscal_period_id = p.fiscal_period_id AND xs.account_type = 'X'
WHERE w.level > 0
