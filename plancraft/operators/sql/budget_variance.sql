-- Cell-by-cell variance of each budget against its base version; percent rounded half away from zero
-- with exact integer arithmetic on amounts scaled by 10^4.
WITH pairs AS (
    SELECT h.budget_header_id AS cmp, h.base_budget_header_id AS base
    FROM budget_header h JOIN budget_header b ON b.budget_header_id = h.base_budget_header_id
), sides AS (
    SELECT p.cmp, p.base, l.gl_account_id, l.cost_center_id, l.fiscal_period_id,
           CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS c, CAST(0 AS DECIMAL(19,4)) AS b
    FROM pairs p JOIN budget_line_item l ON l.budget_header_id = p.cmp
    UNION ALL
    SELECT p.cmp, p.base, l.gl_account_id, l.cost_center_id, l.fiscal_period_id,
           CAST(0 AS DECIMAL(19,4)), CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4))
    FROM pairs p JOIN budget_line_item l ON l.budget_header_id = p.base
), cells AS (
    SELECT cmp, base, gl_account_id, cost_center_id, fiscal_period_id,
           CAST(SUM(b) AS DECIMAL(19,4)) AS base_amount, CAST(SUM(c) AS DECIMAL(19,4)) AS comparison_amount
    FROM sides GROUP BY ALL
), v AS (
    SELECT *, CAST(comparison_amount - base_amount AS DECIMAL(19,4)) AS variance,
           CAST(CAST(comparison_amount - base_amount AS DECIMAL(38,4)) * 10000 AS HUGEINT) AS vi,
           CAST(CAST(base_amount AS DECIMAL(38,4)) * 10000 AS HUGEINT) AS bi
    FROM cells
)
SELECT v.cmp AS comparison_budget_id, v.base AS base_budget_id, v.gl_account_id, a.account_number, a.account_type,
       v.cost_center_id, cc.cost_center_code, v.fiscal_period_id, p.fiscal_year, p.fiscal_month,
       v.base_amount, v.comparison_amount, v.variance,
       CASE WHEN v.bi = 0 THEN NULL
            ELSE CAST(sign(v.vi) * sign(v.bi) * ((2 * abs(v.vi) * 10000 + abs(v.bi)) // (2 * abs(v.bi))) AS DECIMAL(20,0))
                 * CAST(0.01 AS DECIMAL(3,2)) END AS variance_pct,
       CASE WHEN v.variance > 0 THEN 'FAVORABLE' WHEN v.variance < 0 THEN 'UNFAVORABLE' ELSE 'ON_TARGET' END AS status,
       COALESCE(v.bi <> 0 AND abs(v.vi) * 100 > 100 * abs(v.bi), false) AS is_flagged
FROM v
LEFT JOIN gl_account a ON a.gl_account_id = v.gl_account_id
LEFT JOIN cost_center cc ON cc.cost_center_id = v.cost_center_id
LEFT JOIN fiscal_period p ON p.fiscal_period_id = v.fiscal_period_id
