WITH invoices AS (
  SELECT *, regexp_replace(vendor_no, '\.0$', '') AS vendor,
         nullif(lower(regexp_replace(invoice_no, '[^\p{L}\p{Nd}]', '', 'g')), '') AS number
  FROM vendor_items
  WHERE doc_type = 'KR' AND amount <> 0 AND vendor_no IS NOT NULL AND doc_number IS NOT NULL AND doc_date IS NOT NULL)
SELECT b.item_id, arg_max(a.item_id, (a.doc_date, a.item_id)) AS earlier_item_id,
       CAST(b.doc_date - max(a.doc_date) AS INTEGER) AS days, b.amount,
       b.number = nullif(arg_max(coalesce(a.number, ''), (a.doc_date, a.item_id)), '') AS same_number
FROM invoices b JOIN invoices a
  ON a.vendor = b.vendor AND a.amount = b.amount AND a.doc_number <> b.doc_number
 AND b.doc_date - a.doc_date BETWEEN 0 AND 10 AND (a.doc_date, a.item_id) < (b.doc_date, b.item_id)
GROUP BY b.item_id, b.doc_date, b.amount, b.number
