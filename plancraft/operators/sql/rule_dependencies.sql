-- Transitive prerequisites of active, effective rules with the shortest distance, to depth 10, stopping at cycles.
WITH RECURSIVE walk(rule_id, cur, visited, d) AS (
    SELECT allocation_rule_id, allocation_rule_id, [allocation_rule_id], 0 FROM allocation_rule
    WHERE is_active AND effective_from_date <= DATE '2026-12-31' AND (effective_to_date IS NULL OR effective_to_date >= DATE '2026-12-31')
    UNION ALL
    SELECT w.rule_id, n.allocation_rule_id, list_append(w.visited, n.allocation_rule_id), w.d + 1
    FROM walk w JOIN allocation_rule r ON r.allocation_rule_id = w.cur
    JOIN allocation_rule n ON n.allocation_rule_id = r.depends_on_rule_id
    WHERE w.d < 10 AND NOT list_contains(w.visited, n.allocation_rule_id)
), back AS (
    SELECT w.rule_id, w.rule_id AS prereq, w.d + 1 AS d
    FROM walk w JOIN allocation_rule r ON r.allocation_rule_id = w.cur
    WHERE r.depends_on_rule_id = w.rule_id AND w.d < 10
)
SELECT rule_id AS allocation_rule_id, prereq AS prerequisite_rule_id, CAST(MIN(d) AS INTEGER) AS distance
FROM (SELECT rule_id, cur AS prereq, d FROM walk WHERE d > 0 UNION ALL SELECT * FROM back)
GROUP BY ALL
