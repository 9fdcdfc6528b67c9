-- Both-word keyword-pair counts of list R01A01 per grant year.
WITH pairs AS (
  SELECT list_name, line_no, parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT list_name, line_no,
               string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A01') t
)
SELECT CASE WHEN regexp_full_match(trim(p.patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(p.patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, wordA, wordB, count(*) AS count
FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN (SELECT DISTINCT * FROM patent) p USING (patent_id) JOIN pairs k ON (coalesce(g.abstract LIKE '%' || k.wordA || '%', false) OR coalesce(g.description LIKE '%' || k.wordA || '%', false))
                        AND (coalesce(g.abstract LIKE '%' || k.wordB || '%', false) OR coalesce(g.description LIKE '%' || k.wordB || '%', false))
GROUP BY 1, wordA, wordB
