-- Joined assignee x CPC rows per CPC group and owner kind (types 2, 3 company; 4, 5 individual; else other).
SELECT c.cpc_group,
       CASE WHEN a.assignee_type IN (2, 3) THEN 'company' WHEN a.assignee_type IN (4, 5) THEN 'individual'
            ELSE 'other' END AS owner_kind,
       count(*) AS count
FROM assignee a JOIN cpc c USING (patent_id)
GROUP BY 1, 2
