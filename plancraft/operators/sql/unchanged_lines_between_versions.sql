-- Lines unchanged, changed, added and removed between each budget and its base, by cell fingerprint.
WITH pairs AS (
    SELECT h.budget_header_id AS b, h.base_budget_header_id AS a
    FROM budget_header h JOIN budget_header x ON x.budget_header_id = h.base_budget_header_id
), fp AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id,
           sha256(concat_ws('|', CAST(gl_account_id AS VARCHAR), CAST(cost_center_id AS VARCHAR), CAST(fiscal_period_id AS VARCHAR),
                            CAST(CAST(original_amount + adjusted_amount AS DECIMAL(19,4)) AS VARCHAR))) AS h
    FROM budget_line_item
), nb AS (
    SELECT p.b, p.a, gl_account_id, cost_center_id, fiscal_period_id, MAX(h) AS h FROM pairs p JOIN fp ON fp.budget_header_id = p.b GROUP BY ALL
), ob AS (
    SELECT p.b, p.a, gl_account_id, cost_center_id, fiscal_period_id, MAX(h) AS h FROM pairs p JOIN fp ON fp.budget_header_id = p.a GROUP BY ALL
), cells AS (
    SELECT COALESCE(nb.b, ob.b) AS b, COALESCE(nb.a, ob.a) AS a, nb.h AS hn, ob.h AS ho
    FROM nb FULL JOIN ob ON nb.b = ob.b AND nb.a = ob.a AND nb.gl_account_id = ob.gl_account_id
         AND nb.cost_center_id = ob.cost_center_id AND nb.fiscal_period_id = ob.fiscal_period_id
)
SELECT p.b AS budget_header_id, p.a AS base_budget_header_id,
       CAST(COUNT(*) FILTER (WHERE hn IS NOT NULL AND hn = ho) AS BIGINT) AS unchanged,
       CAST(COUNT(*) FILTER (WHERE hn IS NOT NULL AND ho IS NOT NULL AND hn <> ho) AS BIGINT) AS changed,
       CAST(COUNT(*) FILTER (WHERE ho IS NULL AND hn IS NOT NULL) AS BIGINT) AS added,
       CAST(COUNT(*) FILTER (WHERE hn IS NULL AND ho IS NOT NULL) AS BIGINT) AS removed
FROM pairs p LEFT JOIN cells c ON c.b = p.b AND c.a = p.a
GROUP BY p.b, p.a
