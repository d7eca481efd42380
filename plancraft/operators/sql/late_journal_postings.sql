-- Journals posted after their period ended or after it was closed.
SELECT j.journal_id, j.fiscal_period_id, j.status_code,
       CAST(date_diff('day', p.period_end_date, j.posting_date) AS INTEGER) AS days_late,
       COALESCE(j.posted_date_time > p.closed_date_time, false) AS after_close
FROM consolidation_journal j JOIN fiscal_period p ON p.fiscal_period_id = j.fiscal_period_id
WHERE COALESCE(j.posting_date > p.period_end_date, false) OR COALESCE(j.posted_date_time > p.closed_date_time, false)
