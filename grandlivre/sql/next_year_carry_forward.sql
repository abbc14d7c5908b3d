WITH acct AS (
  SELECT k, target_prefix, target_label FROM (
    SELECT regexp_replace(gl_account, '\.0$', '') AS k, target_prefix, target_label,
           row_number() OVER (PARTITION BY regexp_replace(gl_account, '\.0$', '') ORDER BY row_no DESC) AS rn
    FROM account_map WHERE gl_account IS NOT NULL) WHERE rn = 1),
combined AS (
  SELECT 'posted' AS source, * FROM ledger_posted
  UNION ALL
  SELECT 'parked' AS source, p.* FROM ledger_parked p
  WHERE NOT EXISTS (SELECT 1 FROM ledger_posted q WHERE q.doc_number IS NOT DISTINCT FROM p.doc_number)),
moves AS (
  SELECT company_code, regexp_replace(gl_account, '\.0$', '') AS gl_account, 0 AS opening, amount AS movement
  FROM combined WHERE amount IS NOT NULL AND posting_date BETWEEN DATE '2018-10-01' AND DATE '2019-09-30'
  UNION ALL
  SELECT company_code, regexp_replace(gl_account, '\.0$', ''), balance, 0 FROM carry_forward WHERE balance IS NOT NULL)
SELECT company_code, gl_account, CAST(sum(opening) AS DECIMAL(38,2)) AS opening, CAST(sum(movement) AS DECIMAL(38,2)) AS movement,
       CAST(sum(opening) + sum(movement) AS DECIMAL(38,2)) AS balance
FROM moves LEFT JOIN acct ON acct.k = gl_account
WHERE regexp_matches(coalesce(target_prefix, '') || gl_account, '^[1-5]')
GROUP BY company_code, gl_account
