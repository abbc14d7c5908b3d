WITH acct AS (
  SELECT k, target_prefix FROM (
    SELECT regexp_replace(gl_account, '\.0$', '') AS k, target_prefix,
           row_number() OVER (PARTITION BY regexp_replace(gl_account, '\.0$', '') ORDER BY row_no DESC) AS rn
    FROM account_map WHERE gl_account IS NOT NULL) WHERE rn = 1),
l AS (SELECT line_id, regexp_replace(gl_account, '\.0$', '') AS a FROM ledger_posted)
SELECT l.line_id,
       CASE WHEN acct.target_prefix IS NOT NULL THEN acct.target_prefix || l.a ELSE l.a END AS CompteNum,
       coalesce(acct.target_prefix IS NOT NULL, false) AS account_mapped
FROM l LEFT JOIN acct ON acct.k = l.a
