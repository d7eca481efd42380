-- Rejected and archived budgets with the number of their lines.
SELECT h.budget_header_id, CAST(COUNT(l.budget_line_item_id) AS BIGINT) AS lines_deleted
FROM budget_header h LEFT JOIN budget_line_item l ON l.budget_header_id = h.budget_header_id
WHERE h.status_code IN ('REJECTED', 'ARCHIVED')
GROUP BY h.budget_header_id
