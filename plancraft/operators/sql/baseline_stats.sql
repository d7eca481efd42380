-- Per forecast series: points, last position, weighted mean, least-squares slope and sample deviation.
WITH h AS (
    SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id,
           CAST(l.original_amount + l.adjusted_amount AS DOUBLE) AS y,
           CAST(row_number() OVER (PARTITION BY l.budget_header_id, l.gl_account_id, l.cost_center_id
                                   ORDER BY p.fiscal_year, p.fiscal_month, l.budget_line_item_id) AS DOUBLE) AS x
    FROM budget_line_item l
    JOIN budget_header b ON b.budget_header_id = l.budget_header_id AND b.status_code IN ('APPROVED', 'LOCKED')
    JOIN fiscal_period p ON p.fiscal_period_id = l.fiscal_period_id AND p.fiscal_year >= b.fiscal_year - 1
), s AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, COUNT(*) AS n, MAX(x) AS last_x,
           SUM(y * pow(0.9, 12 - x)) / SUM(pow(0.9, 12 - x)) AS w,
           SUM(x) AS sx, SUM(y) AS sy, SUM(x * y) AS sxy, SUM(x * x) AS sxx, stddev_samp(y) AS sd
    FROM h GROUP BY ALL
)
SELECT budget_header_id, gl_account_id, cost_center_id, CAST(n AS BIGINT) AS points, CAST(last_x AS BIGINT) AS last_position,
       w AS weighted_mean,
       CASE WHEN n > 1 AND n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) ELSE 0.0 END AS slope,
       CASE WHEN n > 1 THEN sd END AS std_dev
FROM s
