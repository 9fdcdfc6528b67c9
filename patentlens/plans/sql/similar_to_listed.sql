-- Cosine between each unlisted patent's weighted words and the sum of those of the patents on one list.
WITH texts AS (SELECT DISTINCT patent_id, description_text FROM detail_text WHERE description_text IS NOT NULL),
words AS (
  SELECT patent_id, unnest(string_split(rtrim(description_text, ' '), ' ')) AS value FROM texts
), tf AS (
  SELECT patent_id, value, count(*) AS times FROM words
  WHERE value NOT IN ('', 'a', 'an', 'the', 'in', 'on', 'at', 'to', 'of', 'for', 'and', 'is', 'as', 'be') GROUP BY ALL
), idf AS (
  SELECT value, ln((SELECT count(DISTINCT patent_id) FROM tf) / count(*)) AS weight FROM tf GROUP BY value
), weights AS (SELECT patent_id, value, times * weight AS w FROM tf JOIN idf USING (value)),
listed AS (SELECT DISTINCT patent_id FROM patent_ids WHERE list_name = 'litigation.csv'),
profile AS (SELECT value, sum(w) AS p FROM weights WHERE patent_id IN (FROM listed) GROUP BY value)
SELECT patent_id, coalesce(sum(w * p) / nullif(sqrt(sum(w * w) * (SELECT sum(p * p) FROM profile)), 0), 0) AS similarity
FROM weights LEFT JOIN profile USING (value) WHERE patent_id NOT IN (FROM listed) GROUP BY patent_id ORDER BY similarity DESC, patent_id
