SELECT line_id, doc_type AS JournalCode, header_text AS JournalLib, doc_number AS EcritureNum,
       posting_date AS EcritureDate, gl_account AS CompteNum, gl_account AS CompteLib,
       offset_account AS CompAuxLib, reference AS PieceRef, doc_date AS PieceDate, item_text AS EcritureLib,
       amount, entry_date AS ValidDate, '' AS EcritureLet, CAST(NULL AS DATE) AS DateLet,
       '' AS MontantDevise, '' AS Idevise
FROM ledger_posted
