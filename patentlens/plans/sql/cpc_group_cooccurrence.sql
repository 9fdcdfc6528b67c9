-- Patents per pair of distinct CPC groups assigned to the same patent.
WITH s AS (SELECT DISTINCT patent_id, cpc_group FROM cpc WHERE cpc_group IS NOT NULL)
SELECT a.cpc_group AS group_a, b.cpc_group AS group_b, count(*) AS patents
FROM s a JOIN s b ON a.patent_id = b.patent_id AND a.cpc_group < b.cpc_group
GROUP BY 1, 2
