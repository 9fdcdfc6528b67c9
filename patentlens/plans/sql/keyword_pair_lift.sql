-- Both-word rows of each keyword pair of list R01A01 against those expected by chance.
WITH pairs AS (
  SELECT DISTINCT parts[1] AS wordA, parts[2] AS wordB
  FROM (SELECT string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A01') t
  WHERE len(parts) >= 2
), rows AS (
  SELECT g.abstract, g.description FROM gov_interest g JOIN gov_interest_org o USING (patent_id)
), held AS (
  SELECT k.wordA, k.wordB,
         coalesce(g.abstract LIKE '%' || k.wordA || '%', false) OR coalesce(g.description LIKE '%' || k.wordA || '%', false) AS a,
         coalesce(g.abstract LIKE '%' || k.wordB || '%', false) OR coalesce(g.description LIKE '%' || k.wordB || '%', false) AS b
  FROM rows g, pairs k
)
SELECT wordA, wordB, count(*) FILTER (a) AS rows_a, count(*) FILTER (b) AS rows_b, count(*) FILTER (a AND b) AS rows_both,
       count(*) FILTER (a) * count(*) FILTER (b) / count(*) AS expected,
       count(*) FILTER (a AND b) / (count(*) FILTER (a) * count(*) FILTER (b) / count(*)) AS lift
FROM held
GROUP BY wordA, wordB
HAVING count(*) FILTER (a AND b) > 0
