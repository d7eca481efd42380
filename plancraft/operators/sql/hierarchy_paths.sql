-- Name path of every cost center from the farthest of its (at most 20) ancestors, ignoring activity and dates.
WITH RECURSIVE up(cost_center_id, cur, names, n) AS (
    SELECT cost_center_id, parent_cost_center_id, [cost_center_name], 1 FROM cost_center
    UNION ALL
    SELECT u.cost_center_id, p.parent_cost_center_id, list_append(u.names, p.cost_center_name), u.n + 1
    FROM up u JOIN cost_center p ON p.cost_center_id = u.cur
    WHERE u.n < 20
), last AS (
    SELECT *, row_number() OVER (PARTITION BY cost_center_id ORDER BY n DESC) AS rn FROM up
)
SELECT cost_center_id, array_to_string(list_reverse(names), ' > ') AS path, CAST(n AS INTEGER) AS depth FROM last WHERE rn = 1
