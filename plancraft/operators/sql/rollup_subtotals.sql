-- Own and subtree totals of final amounts per budget and node of the active tree (2026-12-31, depth 10).
WITH RECURSIVE q AS (
    SELECT *, COALESCE(is_active AND effective_from_date <= DATE '2026-12-31'
                       AND (effective_to_date IS NULL OR effective_to_date >= DATE '2026-12-31'), false) AS ok
    FROM cost_center
), walk(cost_center_id, parent_cost_center_id, level, names, ids, w) AS (
    SELECT cost_center_id, parent_cost_center_id, 0, [cost_center_name], [cost_center_id], CAST(allocation_weight AS DOUBLE)
    FROM q WHERE parent_cost_center_id IS NULL AND ok
    UNION ALL
    SELECT c.cost_center_id, c.parent_cost_center_id, w.level + 1, list_append(w.names, c.cost_center_name),
           list_append(w.ids, c.cost_center_id), w.w * CAST(c.allocation_weight AS DOUBLE)
    FROM walk w JOIN q c ON c.parent_cost_center_id = w.cost_center_id AND c.ok
    WHERE w.level < 10
)
, anc AS (SELECT cost_center_id, unnest(ids) AS ancestor_id FROM walk),
per AS (
    SELECT budget_header_id, cost_center_id, SUM(original_amount + adjusted_amount) AS amount, COUNT(*) AS n
    FROM budget_line_item GROUP BY ALL
)
SELECT p.budget_header_id, a.ancestor_id AS cost_center_id,
       CAST(COALESCE(SUM(CASE WHEN p.cost_center_id = a.ancestor_id THEN p.amount END), 0) AS DECIMAL(19,4)) AS own_amount,
       CAST(SUM(p.amount) AS DECIMAL(19,4)) AS subtotal_amount,
       CAST(SUM(p.n) AS BIGINT) AS line_count
FROM per p JOIN anc a ON a.cost_center_id = p.cost_center_id
GROUP BY p.budget_header_id, a.ancestor_id
HAVING SUM(p.n) > 0
