WITH codes AS (
  SELECT tax_code, regexp_replace(vat_account, '\.0$', '') AS vat_account, rate
  FROM (SELECT *, row_number() OVER (PARTITION BY tax_code ORDER BY row_no DESC) AS k FROM tax_codes WHERE tax_code IS NOT NULL)
  WHERE k = 1 AND vat_account IS NOT NULL
), lines AS (
  SELECT line_id, regexp_replace(gl_account, '\.0$', '') AS account, strftime(posting_date, '%Y-%m') AS period, amount
  FROM ledger_posted WHERE amount IS NOT NULL
), parts AS (
  SELECT account AS vat_account, period, amount AS posted, CAST(0 AS DECIMAL(38, 2)) AS implied
  FROM lines WHERE account IN (SELECT vat_account FROM codes)
  UNION ALL
  SELECT vat_account, period, 0, round(CAST(tax_base * rate AS DECIMAL(38, 6)) * CAST(0.01 AS DECIMAL(4, 2)), 2)
  FROM line_tax JOIN codes USING (tax_code) JOIN lines USING (line_id) WHERE tax_base IS NOT NULL AND rate IS NOT NULL
)
SELECT vat_account, period, CAST(sum(posted) AS DECIMAL(38, 2)) AS posted_vat, CAST(sum(implied) AS DECIMAL(38, 2)) AS implied_vat,
       CAST(sum(posted) - sum(implied) AS DECIMAL(38, 2)) AS difference, sum(posted) = sum(implied) AS reconciled
FROM parts GROUP BY vat_account, period
