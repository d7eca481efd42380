-- Amounts per budget, node of the active tree and account, numbered in tree order, not rolled up.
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
, nodes AS (SELECT cost_center_id, CAST(level AS INTEGER) AS level, array_to_string(list_transform(ids, lambda x: CASE WHEN length(CAST(x AS VARCHAR)) >= 10 THEN CAST(x AS VARCHAR)
                                                        ELSE lpad(CAST(x AS VARCHAR), 10, '0') END), '/') AS sort_path FROM walk),
sums AS (
    SELECT budget_header_id, cost_center_id, gl_account_id,
           CAST(SUM(original_amount + adjusted_amount) AS DECIMAL(19,4)) AS amount, CAST(COUNT(*) AS BIGINT) AS line_count
    FROM budget_line_item GROUP BY ALL
)
SELECT s.budget_header_id, s.cost_center_id, s.gl_account_id, n.level, n.sort_path, s.amount, s.line_count,
       CAST(row_number() OVER (PARTITION BY s.budget_header_id ORDER BY n.sort_path, s.gl_account_id, s.cost_center_id) AS BIGINT) AS row_order
FROM sums s JOIN nodes n ON n.cost_center_id = s.cost_center_id
