-- Patents whose descriptions hold both words, scored 2.0 per matching row.
SELECT patent_id, sum(CASE WHEN coalesce(description_text LIKE '%' || 'cache' || '%', false) THEN 2.0 ELSE 1.0 END)::DOUBLE AS weightedCount
FROM detail_text WHERE coalesce(description_text LIKE '%' || 'cache' || '%', false) AND coalesce(description_text LIKE '%' || 'coherency' || '%', false) GROUP BY 1
