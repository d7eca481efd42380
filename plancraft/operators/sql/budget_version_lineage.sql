-- Each budget's chain of base versions to its original, stopping at a missing or already visited budget.
WITH RECURSIVE walk(budget_header_id, cur, visited, depth) AS (
    SELECT budget_header_id, budget_header_id, [budget_header_id], 0 FROM budget_header
    UNION ALL
    SELECT w.budget_header_id, b.budget_header_id, list_append(w.visited, b.budget_header_id), w.depth + 1
    FROM walk w JOIN budget_header h ON h.budget_header_id = w.cur
    JOIN budget_header b ON b.budget_header_id = h.base_budget_header_id
    WHERE NOT list_contains(w.visited, b.budget_header_id)
), last AS (
    SELECT *, row_number() OVER (PARTITION BY budget_header_id ORDER BY depth DESC) AS rn FROM walk
)
SELECT budget_header_id, cur AS origin_budget_id, CAST(depth AS INTEGER) AS depth,
       array_to_string(visited, '>') AS chain
FROM last WHERE rn = 1
