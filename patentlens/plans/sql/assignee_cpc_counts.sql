-- Joined assignee x CPC rows per CPC group for owners containing the company name.
SELECT c.cpc_group, count(*) AS count
FROM assignee a JOIN cpc c USING (patent_id)
WHERE contains(a.disambig_assignee_organization, 'Norvale Limited')
GROUP BY c.cpc_group
