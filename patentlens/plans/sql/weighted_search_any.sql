-- Patents whose descriptions hold either word, scored by the first word held.
SELECT patent_id, sum(CASE WHEN coalesce(description_text LIKE '%' || 'cache' || '%', false) THEN 2.0 ELSE 1.0 END)::DOUBLE AS weightedCount
FROM detail_text WHERE coalesce(description_text LIKE '%' || 'cache' || '%', false) OR coalesce(description_text LIKE '%' || 'coherency' || '%', false) GROUP BY 1
