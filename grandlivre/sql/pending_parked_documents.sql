SELECT doc_number, count(*) AS lines, count(*) - count(amount) AS no_amount,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS DECIMAL(38,2)) AS debit,
       CAST(coalesce(-sum(amount) FILTER (amount < 0), 0) AS DECIMAL(38,2)) AS credit,
       coalesce(sum(amount), 0) = 0 AS balanced, min(posting_date) AS first_posting, max(posting_date) AS last_posting
FROM ledger_parked p
WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number)
GROUP BY doc_number
