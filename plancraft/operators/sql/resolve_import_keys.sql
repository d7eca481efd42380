-- Account, cost-center and period ids of each staged row by exact, case-sensitive match.
WITH d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no) AS rn FROM budget_import) WHERE rn = 1
), t AS (
    SELECT batch_id, line_no, NULLIF(trim(account_number, ' '), '') AS acc, NULLIF(trim(cost_center_code, ' '), '') AS cc,
           NULLIF(trim(fiscal_year, ' '), '') AS y, NULLIF(trim(fiscal_month, ' '), '') AS m
    FROM d
), p AS (
    SELECT batch_id, line_no, acc, cc,
           CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS y,
           CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS m
    FROM t
)
SELECT p.batch_id, CAST(p.line_no AS BIGINT) AS line_no, a.gl_account_id, c.cost_center_id, f.fiscal_period_id
FROM p
LEFT JOIN gl_account a ON a.account_number = p.acc
LEFT JOIN cost_center c ON c.cost_center_code = p.cc
LEFT JOIN fiscal_period f ON f.fiscal_year = p.y AND f.fiscal_month = p.m
