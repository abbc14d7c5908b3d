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
l AS (SELECT *, regexp_replace(gl_account, '\.0$', '') AS a FROM combined WHERE amount IS NOT NULL),
core AS (
  SELECT source, line_id, company_code, doc_type AS JournalCode, header_text AS JournalLib, doc_number AS EcritureNum,
         posting_date AS EcritureDate,
         CASE WHEN acct.target_prefix IS NOT NULL THEN acct.target_prefix || l.a ELSE l.a END AS CompteNum,
         coalesce(acct.target_label, l.a) AS CompteLib,
         coalesce(acct.target_prefix IS NOT NULL, false) AS account_mapped, l.a AS account,
         CAST(NULL AS VARCHAR) AS CompAuxNum, offset_account AS CompAuxLib, reference AS PieceRef,
         doc_date AS PieceDate, item_text AS EcritureLib,
         CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(18,2)) AS Debit,
         CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(18,2)) AS Credit,
         '' AS EcritureLet, CAST(NULL AS DATE) AS DateLet, entry_date AS ValidDate, '' AS MontantDevise, '' AS Idevise
  FROM l LEFT JOIN acct ON acct.k = l.a),
unmapped AS (SELECT account AS gl_account, count(*) AS lines FROM core WHERE NOT account_mapped AND account IS NOT NULL GROUP BY account),
pairs AS (
  SELECT u.gl_account, a.target_prefix,
         len(list_filter(range(1, 1 + least(length(u.gl_account), length(a.k))), lambda n: substr(u.gl_account, 1, n) = substr(a.k, 1, n))) AS shared
  FROM unmapped u CROSS JOIN acct a WHERE a.target_prefix IS NOT NULL),
closest AS (SELECT * FROM pairs WHERE shared > 0 QUALIFY shared = max(shared) OVER (PARTITION BY gl_account)),
votes AS (SELECT gl_account, shared, target_prefix, count(*) AS agreeing FROM closest GROUP BY gl_account, shared, target_prefix),
best AS (SELECT *, sum(agreeing) OVER (PARTITION BY gl_account) AS neighbours FROM votes QUALIFY row_number() OVER (PARTITION BY gl_account ORDER BY agreeing DESC, target_prefix COLLATE "C") = 1)
SELECT u.gl_account, u.lines, b.target_prefix, CAST(coalesce(b.shared, 0) AS INTEGER) AS shared,
       CAST(coalesce(b.neighbours, 0) AS BIGINT) AS neighbours, coalesce(b.agreeing, 0) AS agreeing
FROM unmapped u LEFT JOIN best b USING (gl_account)
