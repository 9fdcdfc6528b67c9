-- The five organisations with the most joined rows per CPC group.
SELECT cpc_group, list({'disambig_assignee_organization': disambig_assignee_organization, 'count': count} ORDER BY count DESC, disambig_assignee_organization) AS top_assignees
FROM (SELECT *, row_number() OVER (PARTITION BY cpc_group ORDER BY count DESC, disambig_assignee_organization) AS r
      FROM (SELECT c.cpc_group, a.disambig_assignee_organization, count(*) AS count
            FROM assignee a JOIN cpc c USING (patent_id)
            WHERE a.disambig_assignee_organization IS NOT NULL AND c.cpc_group IS NOT NULL GROUP BY 1, 2) t) t
WHERE r <= 5
GROUP BY cpc_group
