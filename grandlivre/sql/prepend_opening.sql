WITH acct AS (
  SELECT k, target_prefix, target_label FROM (
    SELECT regexp_replace(gl_account, '\.0$', '') AS k, target_prefix, target_label,
           row_number() OVER (PARTITION BY regexp_replace(gl_account, '\.0$', '') ORDER BY row_no DESC) AS rn
    FROM account_map WHERE gl_account IS NOT NULL) WHERE rn = 1),
c AS (SELECT *, regexp_replace(gl_account, '\.0$', '') AS a FROM carry_forward WHERE balance IS NOT NULL),
opening AS (
  SELECT 'AN' AS JournalCode, 'A NOVEAU' AS JournalLib, 'AN000001' AS EcritureNum, DATE '2018-10-28' AS EcritureDate,
         CASE WHEN acct.target_prefix IS NOT NULL THEN acct.target_prefix || c.a ELSE c.a END AS CompteNum,
         coalesce(acct.target_label, c.a) AS CompteLib, CAST(NULL AS VARCHAR) AS CompAuxNum, '' AS CompAuxLib,
         '' AS PieceRef, DATE '2018-10-28' AS PieceDate, '' AS EcritureLib,
         CAST(CASE WHEN balance > 0 THEN balance ELSE 0 END AS DECIMAL(18,2)) AS Debit,
         CAST(CASE WHEN balance < 0 THEN -balance ELSE 0 END AS DECIMAL(18,2)) AS Credit,
         '' AS EcritureLet, CAST(NULL AS DATE) AS DateLet, DATE '2018-10-28' AS ValidDate, '' AS MontantDevise, '' AS Idevise
  FROM c LEFT JOIN acct ON acct.k = c.a),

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
  FROM l LEFT JOIN acct ON acct.k = l.a)
SELECT 'opening' AS source, CAST(NULL AS BIGINT) AS line_id, 0 AS rank, JournalCode, JournalLib, EcritureNum, EcritureDate, CompteNum, CompteLib, CompAuxNum, CompAuxLib, PieceRef, PieceDate, EcritureLib, Debit, Credit, EcritureLet, DateLet, ValidDate, MontantDevise, Idevise FROM opening
UNION ALL
SELECT source, line_id, 1 AS rank, JournalCode, JournalLib, EcritureNum, EcritureDate, CompteNum, CompteLib, CompAuxNum, CompAuxLib, PieceRef, PieceDate, EcritureLib, Debit, Credit, EcritureLet, DateLet, ValidDate, MontantDevise, Idevise FROM core
