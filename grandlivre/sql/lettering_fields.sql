SELECT line_id, assignment AS EcritureLet,
       CASE WHEN assignment IS NOT NULL THEN entry_date END AS DateLet
FROM ledger_posted
