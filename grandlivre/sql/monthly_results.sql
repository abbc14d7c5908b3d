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
results AS (
  SELECT company_code, substr(CompteNum, 1, 2) AS heading, CAST(date_trunc('month', EcritureDate) AS DATE) AS month, sum(Credit - Debit) AS amount
  FROM core WHERE substr(CompteNum, 1, 1) IN ('6', '7') AND EcritureDate IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT h.company_code, h.heading, m.month
  FROM (SELECT DISTINCT company_code, heading FROM results) h
  JOIN (SELECT DISTINCT company_code, month FROM results) m ON h.company_code IS NOT DISTINCT FROM m.company_code)
SELECT g.company_code, g.heading, g.month,
       CAST(coalesce(sum(r.amount) FILTER (r.month = g.month), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(r.amount) FILTER (r.month <= g.month AND year(r.month + INTERVAL 3 MONTH) = year(g.month + INTERVAL 3 MONTH)), 0) AS DECIMAL(38,2)) AS year_to_date,
       CAST(coalesce(sum(r.amount) FILTER (r.month = g.month - INTERVAL 12 MONTH), 0) AS DECIMAL(38,2)) AS previous_year
FROM grid g JOIN results r ON r.company_code IS NOT DISTINCT FROM g.company_code AND r.heading = g.heading
GROUP BY ALL
