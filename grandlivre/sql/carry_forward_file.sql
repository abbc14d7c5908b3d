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
  FROM c LEFT JOIN acct ON acct.k = c.a)
SELECT * FROM opening
