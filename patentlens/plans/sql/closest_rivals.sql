-- Cosine between one company's CPC portfolio and every other one's.
WITH owners AS (
  SELECT DISTINCT patent_id, CASE WHEN contains(disambig_assignee_organization, 'Norvale Limited') THEN 'Norvale Limited'
                                  ELSE disambig_assignee_organization END AS owner
  FROM assignee WHERE disambig_assignee_organization IS NOT NULL
), held AS (
  SELECT owner, cpc_group, count(DISTINCT patent_id) AS n FROM owners JOIN cpc USING (patent_id) WHERE cpc_group IS NOT NULL GROUP BY ALL
), company AS (SELECT cpc_group, n AS own FROM held WHERE owner = 'Norvale Limited')
SELECT owner, count(own) AS shared_groups, sum(n * own) / sqrt(sum(n * n)::DOUBLE * (SELECT sum(own * own) FROM company)) AS similarity
FROM held LEFT JOIN company USING (cpc_group) WHERE owner <> 'Norvale Limited'
GROUP BY owner HAVING count(own) > 0 ORDER BY similarity DESC, owner
