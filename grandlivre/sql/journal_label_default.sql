SELECT line_id, coalesce(header_text, doc_type) AS JournalLib FROM ledger_posted
