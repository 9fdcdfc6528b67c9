-- The keyword list with the largest share of its pairs in one text of a patent.
WITH fields AS (
  SELECT list_name, string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS f FROM keyword_lines
), pairs AS (SELECT DISTINCT list_name, f[1] AS a, f[2] AS b FROM fields WHERE len(f) > 1),
words AS (SELECT a AS word FROM pairs UNION SELECT b FROM pairs),
texts AS (SELECT DISTINCT patent_id, description_text AS t FROM detail_text WHERE description_text IS NOT NULL),
hits AS (
  SELECT patent_id, t, word FROM texts JOIN words
    ON CASE WHEN word LIKE '%\_%' ESCAPE '\' OR contains(word, '%') THEN t LIKE '%' || replace(word, '\', '\\') || '%' ESCAPE '\' ELSE contains(t, word) END
), held AS (
  SELECT DISTINCT x.patent_id, list_name, a, b FROM hits x JOIN pairs ON x.word = a JOIN hits y ON y.patent_id = x.patent_id AND y.t = x.t AND y.word = b
), sizes AS (SELECT list_name, count(*) AS pairs FROM pairs GROUP BY list_name),
shares AS (
  SELECT patent_id, list_name AS class, count(*) AS pairs_held, count(*) / any_value(pairs) AS score
  FROM held JOIN sizes USING (list_name) GROUP BY patent_id, list_name
)
SELECT patent_id, class, pairs_held, score FROM shares QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY score DESC, class) = 1
