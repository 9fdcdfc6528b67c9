WITH words AS (
    SELECT DISTINCT patent_id, word
    FROM (SELECT patent_id, unnest(string_split(coalesce(abstract, '') || ' ' || coalesce(description, ''), ' ')) AS word FROM gov_interest)
    WHERE word NOT IN ('', 'a', 'an', 'the', 'in', 'on', 'at', 'to', 'of', 'for', 'and', 'is', 'as', 'be')
      AND translate(word, ',%_\' || chr(10) || chr(13) || chr(65279), '') = word
), classes AS (
    SELECT DISTINCT patent_id, class FROM (SELECT patent_id, unnest(string_split(rpc_num, ' ')) AS class FROM gov_interest) WHERE class <> ''
), sizes AS (
    SELECT class, count(*) AS c, (SELECT count(DISTINCT patent_id) FROM gov_interest) AS n FROM classes GROUP BY class
), used AS (
    SELECT class, word, count(*) AS k, any_value(d) AS d
    FROM words JOIN classes USING (patent_id) JOIN (SELECT word, count(*) AS d FROM words GROUP BY word) USING (word)
    GROUP BY class, word
), keywords AS (
    SELECT class, word FROM used JOIN sizes USING (class)
    QUALIFY row_number() OVER (
        PARTITION BY class ORDER BY CASE WHEN c = n THEN k ELSE k * (n - c) - (d - k) * c END DESC, word
    ) <= 10
)
SELECT class, a.word AS wordA, b.word AS wordB, count(*) AS patents
FROM keywords a JOIN keywords b USING (class) JOIN classes USING (class)
JOIN words wa ON wa.patent_id = classes.patent_id AND wa.word = a.word
JOIN words wb ON wb.patent_id = classes.patent_id AND wb.word = b.word
WHERE a.word < b.word
GROUP BY ALL
