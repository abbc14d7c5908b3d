SELECT doc_type AS JournalCode, header_text AS JournalLib, doc_number AS EcritureNum, posting_date AS EcritureDate, gl_account AS CompteNum, gl_account AS CompteLib,
       CAST(NULL AS VARCHAR) AS CompAuxNum, offset_account AS CompAuxLib, reference AS PieceRef, doc_date AS PieceDate, item_text AS EcritureLib,
       CAST(greatest(amount, 0) AS DECIMAL(18,2)) AS Debit, CAST(greatest(-amount, 0) AS DECIMAL(18,2)) AS Credit,
       '' AS EcritureLet, CAST(NULL AS DATE) AS DateLet, entry_date AS ValidDate, '' AS MontantDevise, '' AS Idevise
FROM ledger_posted WHERE amount IS NOT NULL
