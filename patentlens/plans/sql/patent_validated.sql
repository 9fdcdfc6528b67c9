-- Distinct grant rows whose date, trimmed, is a real YYYY-M-D date, with that date.
SELECT *, CAST(try_strptime(trim(patent_date), '%Y-%m-%d') AS DATE) AS grant_date
FROM (SELECT DISTINCT * FROM patent) p
WHERE regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_strptime(trim(patent_date), '%Y-%m-%d') IS NOT NULL
