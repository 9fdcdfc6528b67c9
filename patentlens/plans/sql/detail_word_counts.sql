-- Token occurrences over all description texts.
SELECT value, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(txt), ' ')) AS value FROM (SELECT description_text AS txt FROM detail_text) t WHERE rtrim(txt) <> '') t
GROUP BY 1
