SELECT line_id,
  replace(replace(replace(replace(item_text, ' NaT ', ''), ' NAN ', ''), ' nan ', ''), ' nannan ', '') AS EcritureLib,
  replace(replace(replace(replace(header_text, ' NaT ', ''), ' NAN ', ''), ' nan ', ''), ' nannan ', '') AS JournalLib,
  replace(replace(replace(replace(reference, ' NaT ', ''), ' NAN ', ''), ' nan ', ''), ' nannan ', '') AS PieceRef
FROM ledger_posted
