-- Top-down walk of the cost-center forest as of 2026-12-31 over active, effective nodes, to depth 10.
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
SELECT cost_center_id, parent_cost_center_id, CAST(level AS INTEGER) AS level,
       array_to_string(names, ' > ') AS name_path,
       array_to_string(list_transform(ids, lambda x: CASE WHEN length(CAST(x AS VARCHAR)) >= 10 THEN CAST(x AS VARCHAR)
                                                        ELSE lpad(CAST(x AS VARCHAR), 10, '0') END), '/') AS sort_path,
       w AS cumulative_weight,
       NOT EXISTS (SELECT 1 FROM q c WHERE c.parent_cost_center_id = walk.cost_center_id AND c.ok) AS is_leaf,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM walk k WHERE k.parent_cost_center_id = walk.cost_center_id) AS child_count
FROM walk
