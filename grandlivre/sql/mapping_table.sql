SELECT gl_account, target_prefix, target_label, row_no FROM (
  SELECT regexp_replace(gl_account, '\.0$', '') AS gl_account, target_prefix, target_label, row_no,
         row_number() OVER (PARTITION BY regexp_replace(gl_account, '\.0$', '') ORDER BY row_no DESC) AS rn
  FROM account_map WHERE gl_account IS NOT NULL
) WHERE rn = 1
