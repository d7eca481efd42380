-- Each cost center's share of its budget's total per account type.
WITH s AS (
    SELECT l.budget_header_id, a.account_type, l.cost_center_id,
           CAST(SUM(l.original_amount + l.adjusted_amount) AS DECIMAL(19,4)) AS amount, CAST(COUNT(*) AS BIGINT) AS line_count
    FROM budget_line_item l JOIN gl_account a ON a.gl_account_id = l.gl_account_id
    GROUP BY ALL
)
SELECT budget_header_id, account_type, cost_center_id, amount, line_count,
       CASE WHEN SUM(amount) OVER w = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER w AS DOUBLE) END AS share
FROM s WINDOW w AS (PARTITION BY budget_header_id, account_type)
