SELECT 'posted' AS source, line_id, doc_number, amount FROM ledger_posted
UNION ALL
SELECT 'parked' AS source, p.line_id, p.doc_number, p.amount FROM ledger_parked p
WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number)
