WITH lines AS (
  SELECT assignment, amount FROM ledger_posted
  UNION ALL
  SELECT assignment, amount FROM ledger_parked p
  WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number)
), totals AS (
  SELECT assignment AS EcritureLet, count(*) AS lines,
         CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(38, 2)) AS debit,
         CAST(coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS DECIMAL(38, 2)) AS credit
  FROM lines WHERE amount IS NOT NULL GROUP BY assignment
)
SELECT EcritureLet, lines, debit, credit, debit - credit AS difference, debit = credit AS balanced,
       CASE WHEN EcritureLet IS NULL OR debit <> credit THEN lines ELSE 0 END AS open_items
FROM totals
