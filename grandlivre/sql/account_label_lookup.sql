WITH acct AS (
  SELECT k, target_label FROM (
    SELECT regexp_replace(gl_account, '\.0$', '') AS k, target_label,
           row_number() OVER (PARTITION BY regexp_replace(gl_account, '\.0$', '') ORDER BY row_no DESC) AS rn
    FROM account_map WHERE gl_account IS NOT NULL) WHERE rn = 1),
l AS (SELECT line_id, regexp_replace(gl_account, '\.0$', '') AS a FROM ledger_posted)
SELECT l.line_id, coalesce(acct.target_label, l.a) AS CompteLib FROM l LEFT JOIN acct ON acct.k = l.a
