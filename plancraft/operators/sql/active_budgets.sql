-- Per period the highest-version approved or locked budget covering it, ties to the highest id.
SELECT fiscal_period_id, budget_header_id, version_number FROM (
    SELECT p.fiscal_period_id, h.budget_header_id, h.version_number,
           row_number() OVER (PARTITION BY p.fiscal_period_id ORDER BY h.version_number DESC, h.budget_header_id DESC) AS rn
    FROM fiscal_period p JOIN budget_header h
      ON h.status_code IN ('APPROVED', 'LOCKED') AND h.start_period_id <= p.fiscal_period_id AND p.fiscal_period_id <= h.end_period_id
) WHERE rn = 1
