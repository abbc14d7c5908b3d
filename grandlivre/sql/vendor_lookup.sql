WITH vend AS (
  SELECT k, vendor_name FROM (
    SELECT regexp_replace(vendor_no, '\.0$', '') AS k, vendor_name,
           row_number() OVER (PARTITION BY regexp_replace(vendor_no, '\.0$', '') ORDER BY row_no DESC) AS rn
    FROM vendor_map WHERE vendor_no IS NOT NULL) WHERE rn = 1)
SELECT p.line_id, 'F' || vend.vendor_name AS CompAuxNum, vend.vendor_name AS CompAuxLib
FROM ledger_posted p LEFT JOIN vend ON vend.k = regexp_replace(p.offset_account, '\.0$', '')
