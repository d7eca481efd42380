-- Debit and credit totals recomputed from the lines of each journal.
WITH s AS (
    SELECT journal_id, COUNT(*) AS n, SUM(COALESCE(debit_amount, 0)) AS d, SUM(COALESCE(credit_amount, 0)) AS c,
           COUNT(*) FILTER (WHERE debit_amount < 0 OR credit_amount < 0 OR (debit_amount > 0 AND credit_amount > 0)) AS bad
    FROM consolidation_journal_line GROUP BY journal_id
)
SELECT j.journal_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(s.d, 0) AS DECIMAL(19,4)) AS debits, CAST(COALESCE(s.c, 0) AS DECIMAL(19,4)) AS credits,
       CAST(COALESCE(s.d, 0) - COALESCE(s.c, 0) AS DECIMAL(19,4)) AS net,
       COALESCE(s.d, 0) = COALESCE(s.c, 0) AS is_balanced,
       COALESCE(j.total_debits = COALESCE(s.d, 0) AND j.total_credits = COALESCE(s.c, 0), false) AS totals_match,
       CAST(COALESCE(s.bad, 0) AS BIGINT) AS invalid_lines
FROM consolidation_journal j LEFT JOIN s ON s.journal_id = j.journal_id
