-- Joined assignee x CPC rows per CPC group over all owners.
SELECT c.cpc_group, count(*) AS count
FROM assignee a JOIN cpc c USING (patent_id)
GROUP BY c.cpc_group
