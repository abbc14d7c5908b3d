SELECT 'posted' AS source, line_id, 'no_amount' AS reason, doc_number, amount FROM ledger_posted WHERE amount IS NULL
UNION ALL
SELECT 'parked', line_id, CASE WHEN posted THEN 'posted_document' ELSE 'no_amount' END, doc_number, amount
FROM (SELECT p.*, EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number) AS posted FROM ledger_parked p)
WHERE posted OR amount IS NULL
