SELECT line_id, amount FROM ledger_posted WHERE amount IS NOT NULL
