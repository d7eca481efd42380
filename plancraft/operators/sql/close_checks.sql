-- Blocking findings per period and close type.
WITH t(close_type) AS (VALUES ('SOFT'), ('HARD'), ('FINAL')),
prior AS (
    SELECT p.fiscal_period_id, (
        SELECT COUNT(*) FROM fiscal_period q
        WHERE q.fiscal_year = p.fiscal_year AND q.fiscal_month < p.fiscal_month
          AND NOT COALESCE(q.is_closed, false) AND NOT COALESCE(q.is_adjustment_period, false)) AS n
    FROM fiscal_period p
),
pending AS (
    SELECT fiscal_period_id, COUNT(*) AS n FROM consolidation_journal WHERE status_code IN ('DRAFT', 'SUBMITTED') GROUP BY ALL
)
SELECT p.fiscal_period_id, t.close_type, 'ALREADY_CLOSED' AS finding_code, CAST(1 AS BIGINT) AS item_count
FROM fiscal_period p, t WHERE p.is_closed
UNION ALL
SELECT pr.fiscal_period_id, t.close_type, 'PRIOR_OPEN', CAST(pr.n AS BIGINT)
FROM prior pr, t WHERE t.close_type IN ('HARD', 'FINAL') AND pr.n > 0
UNION ALL
SELECT pe.fiscal_period_id, 'FINAL', 'PENDING_JOURNALS', CAST(pe.n AS BIGINT)
FROM pending pe JOIN fiscal_period p ON p.fiscal_period_id = pe.fiscal_period_id
