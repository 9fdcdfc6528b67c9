-- Joined rows per competitor and CPC group.
SELECT a.disambig_assignee_organization AS assignee, c.cpc_group, count(*) AS count
FROM assignee a JOIN cpc c USING (patent_id) JOIN patent p USING (patent_id)
WHERE a.disambig_assignee_organization IN ('Norvale Limited', 'Veyralux', 'Halvergate Semiconductor LLC')
GROUP BY 1, 2
