SELECT line_id, regexp_replace(gl_account, '\.0$', '') AS gl_account,
       regexp_replace(offset_account, '\.0$', '') AS offset_account
FROM ledger_posted
