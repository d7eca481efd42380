-- SHA-256 of 'account|cost center|period|final' with the final at four decimals.
SELECT budget_line_item_id,
       sha256(concat_ws('|', CAST(gl_account_id AS VARCHAR), CAST(cost_center_id AS VARCHAR), CAST(fiscal_period_id AS VARCHAR),
                        CAST(CAST(original_amount + adjusted_amount AS DECIMAL(19,4)) AS VARCHAR))) AS row_hash
FROM budget_line_item
