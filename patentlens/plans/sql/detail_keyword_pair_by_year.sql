-- Either-word keyword-pair counts of list R01A02 over full descriptions, per grant year.
WITH pairs AS (
  SELECT parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A02') t
)
SELECT CASE WHEN regexp_full_match(trim(p.patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(year(try_strptime(trim(p.patent_date), '%Y-%m-%d')) AS INTEGER) END AS year,
       wordA, wordB, count(*) AS count
FROM detail_text d JOIN (SELECT DISTINCT * FROM patent) p USING (patent_id)
JOIN pairs k ON coalesce(d.description_text LIKE '%' || k.wordA || '%', false)
             OR coalesce(d.description_text LIKE '%' || k.wordB || '%', false)
GROUP BY 1, 2, 3
