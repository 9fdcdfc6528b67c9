-- Both-word keyword-pair counts of list R01A02 within class R01A02.
WITH pairs AS (
  SELECT list_name, line_no, parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT list_name, line_no,
               string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A02') t
)
SELECT wordA, wordB, count(*) AS count
FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN pairs k ON (coalesce(g.abstract LIKE '%' || k.wordA || '%', false) OR coalesce(g.description LIKE '%' || k.wordA || '%', false))
                        AND (coalesce(g.abstract LIKE '%' || k.wordB || '%', false) OR coalesce(g.description LIKE '%' || k.wordB || '%', false)) AND contains(g.rpc_num, 'R01A02')
GROUP BY wordA, wordB
