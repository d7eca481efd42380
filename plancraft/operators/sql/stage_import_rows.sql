-- Typed staging rows, one per (batch, line): trimmed text, empty as NULL, plain numbers only.
WITH d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no) AS rn FROM budget_import) WHERE rn = 1
), t AS (
    SELECT batch_id, line_no,
           NULLIF(trim(account_number, ' '), '') AS account_number, NULLIF(trim(cost_center_code, ' '), '') AS cost_center_code,
           NULLIF(trim(fiscal_year, ' '), '') AS y, NULLIF(trim(fiscal_month, ' '), '') AS m,
           NULLIF(trim(original_amount, ' '), '') AS o, NULLIF(trim(adjusted_amount, ' '), '') AS a,
           NULLIF(trim(spread_method_code, ' '), '') AS spread_method_code, NULLIF(trim(notes, ' '), '') AS notes
    FROM d
)
SELECT batch_id, CAST(line_no AS BIGINT) AS line_no, account_number, cost_center_code,
       CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS fiscal_year,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS fiscal_month,
       CASE WHEN regexp_full_match(o, '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(o AS DECIMAL(19,4)) END AS original_amount,
       CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,4})?') THEN TRY_CAST(a AS DECIMAL(19,4)) END AS adjusted_amount,
       spread_method_code, notes
FROM t
