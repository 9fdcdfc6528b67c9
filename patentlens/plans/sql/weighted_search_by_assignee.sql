-- Both-word search scores per owning organisation.
SELECT disambig_assignee_organization, sum(2.0)::DOUBLE AS weightedCount, count(DISTINCT patent_id) AS patents
FROM detail_text d JOIN assignee a USING (patent_id)
WHERE coalesce(description_text LIKE '%' || 'cache' || '%', false) AND coalesce(description_text LIKE '%' || 'coherency' || '%', false) AND disambig_assignee_organization IS NOT NULL GROUP BY 1
