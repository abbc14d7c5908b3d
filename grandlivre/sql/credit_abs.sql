SELECT line_id,
       CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(18,2)) AS Debit,
       CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(18,2)) AS Credit
FROM ledger_posted WHERE amount IS NOT NULL
