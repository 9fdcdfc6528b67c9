-- Both-word keyword-pair counts of list R01A01, keywords literal.
WITH pairs AS (
  SELECT list_name, line_no, parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT list_name, line_no,
               string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A01') t
)
SELECT wordA, wordB, count(*) AS count
FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN pairs k ON (coalesce(strpos(g.abstract, k.wordA) > 0, false) OR coalesce(strpos(g.description, k.wordA) > 0, false))
                        AND (coalesce(strpos(g.abstract, k.wordB) > 0, false) OR coalesce(strpos(g.description, k.wordB) > 0, false))
GROUP BY wordA, wordB
