WITH keyed AS (
  SELECT 'account_map' AS map_table, regexp_replace(gl_account, '\.0$', '') AS key_value, row_no, (target_prefix, target_label) AS vals FROM account_map
  UNION ALL SELECT 'vendor_map', regexp_replace(vendor_no, '\.0$', ''), row_no, (vendor_name, NULL) FROM vendor_map
  UNION ALL SELECT 'journal_map', journal_code, row_no, (journal_label, NULL) FROM journal_map
  UNION ALL SELECT 'header_map', header_text, row_no, (journal_label, NULL) FROM header_map)
SELECT map_table, key_value, count(*) AS rows, max(row_no) AS winner_row_no, count(DISTINCT CAST(vals AS VARCHAR)) > 1 AS differ
FROM keyed GROUP BY map_table, key_value HAVING count(*) > 1
