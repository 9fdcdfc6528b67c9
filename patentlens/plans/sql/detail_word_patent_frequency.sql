-- Distinct patents using each description token.
SELECT value, count(DISTINCT patent_id) AS patents
FROM (SELECT patent_id, unnest(string_split(rtrim(txt), ' ')) AS value FROM (SELECT patent_id, description_text AS txt FROM detail_text) t WHERE rtrim(txt) <> '') t
GROUP BY 1
