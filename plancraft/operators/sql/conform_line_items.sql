-- Final amount and locked-budget flag of every line.
SELECT l.budget_line_item_id, CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS final_amount,
       COALESCE(h.locked_date_time IS NOT NULL, false) AS budget_is_locked
FROM budget_line_item l LEFT JOIN budget_header h ON h.budget_header_id = l.budget_header_id
