WITH combined AS (
  SELECT 'posted' AS source, * FROM ledger_posted
  UNION ALL
  SELECT 'parked' AS source, p.* FROM ledger_parked p
  WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number))
SELECT regexp_replace(offset_account, '\.0$', '') AS offset_account, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM combined
WHERE amount IS NOT NULL AND offset_account IS NOT NULL AND regexp_replace(offset_account, '\.0$', '') NOT IN (
  SELECT k FROM (SELECT regexp_replace(vendor_no, '\.0$', '') AS k, arg_max(coalesce(vendor_name, chr(1)), row_no) AS name FROM vendor_map WHERE vendor_no IS NOT NULL GROUP BY 1)
  WHERE name <> chr(1))
GROUP BY 1
