WITH h AS (
  SELECT header_text, journal_label FROM (
    SELECT header_text, journal_label, row_number() OVER (PARTITION BY header_text ORDER BY row_no DESC) AS rn
    FROM header_map WHERE header_text IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT journal_code, journal_label FROM (
    SELECT journal_code, journal_label, row_number() OVER (PARTITION BY journal_code ORDER BY row_no DESC) AS rn
    FROM journal_map WHERE journal_code IS NOT NULL) WHERE rn = 1),
v AS (
  SELECT p.line_id, coalesce(h.journal_label, coalesce(p.header_text, p.doc_type)) AS v
  FROM ledger_posted p LEFT JOIN h ON h.header_text = coalesce(p.header_text, p.doc_type))
SELECT v.line_id, coalesce(j.journal_label, v.v) AS JournalLib FROM v LEFT JOIN j ON j.journal_code = v.v
