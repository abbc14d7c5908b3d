WITH h AS (
  SELECT header_text, journal_label FROM (
    SELECT header_text, journal_label, row_number() OVER (PARTITION BY header_text ORDER BY row_no DESC) AS rn
    FROM header_map WHERE header_text IS NOT NULL) WHERE rn = 1)
SELECT p.line_id, coalesce(h.journal_label, p.header_text) AS JournalLib
FROM ledger_posted p LEFT JOIN h ON h.header_text = p.header_text
