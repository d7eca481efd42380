-- Draft elimination lines for unreconciled pairs outside tolerance, on the lowest cost center of entity 1.
WITH rec AS (
WITH lines AS (
    SELECT l.budget_header_id, l.budget_line_item_id, l.gl_account_id, l.fiscal_period_id,
           split_part(cc.cost_center_code, '-', 1) AS entity, CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS f
    FROM budget_line_item l
    JOIN budget_header h ON h.budget_header_id = l.budget_header_id AND h.status_code IN ('APPROVED', 'LOCKED')
    JOIN cost_center cc ON cc.cost_center_id = l.cost_center_id
), pa AS (
    SELECT gl_account_id, consolidation_account_id AS partner_account_id FROM gl_account
    WHERE intercompany_flag AND consolidation_account_id IS NOT NULL
), sums AS (
    SELECT budget_header_id, entity, gl_account_id, CAST(SUM(f) AS DECIMAL(19,4)) AS amount FROM lines GROUP BY ALL
), pairs AS (
    SELECT a.budget_header_id, a.entity AS entity1_code, COALESCE(b.entity, '') AS entity2_code, a.gl_account_id,
           pa.partner_account_id, a.amount AS A, CAST(COALESCE(b.amount, 0) AS DECIMAL(19,4)) AS B
    FROM sums a JOIN pa ON pa.gl_account_id = a.gl_account_id
    LEFT JOIN sums b ON b.budget_header_id = a.budget_header_id AND b.gl_account_id = pa.partner_account_id
), flags AS (
    SELECT p.budget_header_id, p.entity1_code, p.entity2_code, p.gl_account_id,
           bool_or(s.f + t.f = 0) AS matched, bool_or(abs(s.f + t.f) > 0.01) AS partial
    FROM pairs p
    JOIN lines s ON s.budget_header_id = p.budget_header_id AND s.entity = p.entity1_code AND s.gl_account_id = p.gl_account_id
    JOIN lines t ON t.budget_header_id = p.budget_header_id AND t.entity = p.entity2_code AND t.gl_account_id = p.partner_account_id
               AND t.fiscal_period_id = s.fiscal_period_id
    GROUP BY ALL
)
SELECT p.budget_header_id, p.entity1_code, p.entity2_code, p.gl_account_id, p.partner_account_id,
       p.A AS entity1_amount, CAST(-p.B AS DECIMAL(19,4)) AS entity2_amount, CAST(p.A + p.B AS DECIMAL(19,4)) AS variance,
       CASE WHEN p.A <> 0 THEN CAST(p.A + p.B AS DOUBLE) / abs(CAST(p.A AS DOUBLE)) END AS variance_ratio,
       (abs(p.A + p.B) <= 0.01 OR COALESCE(abs(CAST(p.A + p.B AS DOUBLE) / nullif(abs(CAST(p.A AS DOUBLE)), 0)) <= 0.001, false)) AS is_within_tolerance,
       CASE WHEN abs(p.A + p.B) <= 0.01 OR COALESCE(abs(CAST(p.A + p.B AS DOUBLE) / nullif(abs(CAST(p.A AS DOUBLE)), 0)) <= 0.001, false) THEN 'RECONCILED'
            WHEN COALESCE(f.matched, false) THEN 'MATCHED'
            WHEN COALESCE(f.partial, false) THEN 'PARTIAL_MATCH'
            ELSE 'UNRECONCILED' END AS reconciliation_status
FROM pairs p
LEFT JOIN flags f ON f.budget_header_id = p.budget_header_id AND f.entity1_code = p.entity1_code
                 AND f.entity2_code = p.entity2_code AND f.gl_account_id = p.gl_account_id
WHERE p.A <> 0 OR p.B <> 0
)
, first_cc AS (
    SELECT split_part(cost_center_code, '-', 1) AS entity1_code, MIN(cost_center_id) AS cost_center_id FROM cost_center GROUP BY 1
)
SELECT r.budget_header_id,
       CAST(row_number() OVER (PARTITION BY r.budget_header_id ORDER BY abs(r.variance) DESC, r.entity1_code, r.entity2_code, r.gl_account_id) AS INTEGER) AS line_number,
       r.entity1_code, r.entity2_code, r.gl_account_id, f.cost_center_id,
       CAST(CASE WHEN r.variance > 0 THEN r.variance ELSE 0 END AS DECIMAL(19,4)) AS debit_amount,
       CAST(CASE WHEN r.variance < 0 THEN -r.variance ELSE 0 END AS DECIMAL(19,4)) AS credit_amount
FROM rec r LEFT JOIN first_cc f ON f.entity1_code = r.entity1_code
WHERE r.reconciliation_status = 'UNRECONCILED' AND NOT r.is_within_tolerance
