WITH texts AS (
    SELECT DISTINCT patent_id, description_text AS t FROM detail_text
    WHERE contains(description_text, 'cache') AND contains(description_text, 'coherency')
), pieces AS (
    SELECT patent_id, 'cache' AS a, 'coherency' AS b, unnest(string_split(t, 'cache')[2:]) AS piece FROM texts
    UNION ALL
    SELECT patent_id, 'coherency', 'cache', unnest(string_split(t, 'coherency')[2:]) FROM texts
), passages AS (
    SELECT patent_id, a || left(piece, strpos(piece, b) - 1) || b AS passage FROM pieces WHERE contains(piece, b)
)
SELECT patent_id, passage, length(passage) AS length FROM passages
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY length(passage), passage) = 1
