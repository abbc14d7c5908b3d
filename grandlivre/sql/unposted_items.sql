SELECT p.line_id, p.doc_number FROM ledger_parked p
WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number)
