-- Lines of due auto-reversing journals with debit and credit exchanged, posted where the reversal period is open.
SELECT l.journal_line_id, j.journal_id, j.reversal_period_id, l.gl_account_id, l.cost_center_id, l.credit_amount, l.debit_amount,
       -l.local_currency_amount,
       CASE WHEN EXISTS (SELECT 1 FROM fiscal_period p WHERE p.fiscal_period_id = j.reversal_period_id AND NOT p.is_closed)
            THEN 'POSTED' ELSE 'HELD' END
FROM consolidation_journal j JOIN consolidation_journal_line l USING (journal_id)
WHERE j.status_code = 'POSTED' AND j.is_auto_reverse AND NOT j.is_reversed AND j.reversal_period_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM consolidation_journal r WHERE r.reversed_from_journal_id = j.journal_id)
