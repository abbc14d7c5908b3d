SELECT line_id, strftime(posting_date, '%Y%m%d') AS compact, strftime(posting_date, '%Y/%m/%d') AS slashed
FROM ledger_posted
