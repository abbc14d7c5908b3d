SELECT line_id, posting_date FROM ledger_posted
WHERE posting_date BETWEEN DATE '2018-10-01' AND DATE '2019-09-30'
