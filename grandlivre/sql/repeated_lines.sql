WITH lines AS (
  SELECT 'posted' AS source, * FROM ledger_posted
  UNION ALL BY NAME
  SELECT 'parked' AS source, * FROM ledger_parked p
  WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number)
), sets AS (
  SELECT source, min(line_id) AS line_id, count(*) AS copies, doc_number, amount
  FROM lines WHERE amount IS NOT NULL
  GROUP BY source, company_code, doc_type, header_text, doc_number, posting_date, gl_account, offset_account, reference, item_text, amount,
           doc_currency, amount_doc_currency, local_currency, local_currency_2, amount_local_2, doc_date, entry_date, assignment
)
SELECT source, line_id, copies, doc_number, amount, CAST(amount * (copies - 1) AS DECIMAL(38, 2)) AS excess FROM sets WHERE copies > 1
