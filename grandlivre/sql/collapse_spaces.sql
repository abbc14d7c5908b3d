SELECT line_id, regexp_replace(item_text, ' {2,}', ' ', 'g') AS EcritureLib FROM ledger_posted
