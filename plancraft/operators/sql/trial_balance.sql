-- Budget and posted journal amounts per period and account, each account holding all accounts below it once.
WITH RECURSIVE up(gl_account_id, ancestor_id) AS (
    SELECT gl_account_id, gl_account_id FROM gl_account
    UNION
    SELECT u.gl_account_id, p.gl_account_id
    FROM up u JOIN gl_account a ON a.gl_account_id = u.ancestor_id JOIN gl_account p ON p.gl_account_id = a.parent_account_id
), amounts AS (
    SELECT budget_header_id, fiscal_period_id, gl_account_id, original_amount + adjusted_amount AS b, CAST(0 AS DECIMAL(19,4)) AS d, CAST(0 AS DECIMAL(19,4)) AS c FROM budget_line_item
    UNION ALL
    SELECT j.budget_header_id, j.fiscal_period_id, l.gl_account_id, 0, l.debit_amount, l.credit_amount
    FROM consolidation_journal_line l JOIN consolidation_journal j USING (journal_id) WHERE j.status_code = 'POSTED'
)
SELECT m.budget_header_id, m.fiscal_period_id, a.gl_account_id, a.account_number,
       CAST(sum(b) AS DECIMAL(19,4)), CAST(sum(d) AS DECIMAL(19,4)), CAST(sum(c) AS DECIMAL(19,4)), CAST(sum(d) - sum(c) AS DECIMAL(19,4))
FROM amounts m JOIN up u USING (gl_account_id) JOIN gl_account a ON a.gl_account_id = u.ancestor_id
GROUP BY ALL
