-- Words of patents granted from 2015 on, against their use in earlier ones.
WITH dated AS (
  SELECT patent_id, CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         THEN year(try_cast(trim(patent_date) AS DATE)) END AS year FROM patent
), ages AS (
  SELECT patent_id, coalesce(bool_or(year < 2015), false) AS old, coalesce(bool_or(year >= 2015), false) AS new FROM dated GROUP BY patent_id
), words AS (
  SELECT patent_id, unnest(string_split(rtrim(description_text, ' '), ' ')) AS value FROM detail_text
), used AS (SELECT DISTINCT patent_id, value, old, new FROM words JOIN ages USING (patent_id) WHERE value <> ''),
totals AS (SELECT count(DISTINCT patent_id) FILTER (old) AS old, count(DISTINCT patent_id) FILTER (new) AS new FROM used)
SELECT value, count(*) FILTER (old) AS old_patents, count(*) FILTER (new) AS new_patents,
       (count(*) FILTER (new) / (SELECT new FROM totals)) / nullif(count(*) FILTER (old) / (SELECT old FROM totals), 0) AS growth
FROM used GROUP BY value HAVING count(*) FILTER (new) > 0 ORDER BY growth DESC NULLS FIRST, value
