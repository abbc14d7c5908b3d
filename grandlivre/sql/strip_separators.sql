SELECT line_id, replace(replace(item_text, '-', ''), '/', '') AS EcritureLib,
       replace(header_text, '/', '') AS JournalLib, replace(reference, '/', '') AS PieceRef
FROM ledger_posted
