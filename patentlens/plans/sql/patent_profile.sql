-- One profile per patent: distinct sorted dates, owners, CPC groups, IPC codes.
SELECT patent_id, p.patent_dates,
       coalesce(a.v, []::VARCHAR[]) AS assignees, coalesce(c.v, []::VARCHAR[]) AS cpc_groups,
       coalesce(i.v, []::VARCHAR[]) AS ipc_numbers
FROM (SELECT patent_id, list_sort(coalesce(list(DISTINCT patent_date) FILTER (WHERE patent_date IS NOT NULL), []::VARCHAR[])) AS patent_dates FROM patent GROUP BY 1) p
LEFT JOIN (SELECT patent_id, list_sort(list(DISTINCT disambig_assignee_organization) FILTER (WHERE disambig_assignee_organization IS NOT NULL)) AS v FROM assignee GROUP BY 1) a USING (patent_id)
LEFT JOIN (SELECT patent_id, list_sort(list(DISTINCT cpc_group) FILTER (WHERE cpc_group IS NOT NULL)) AS v FROM cpc GROUP BY 1) c USING (patent_id)
LEFT JOIN (SELECT patent_id, list_sort(list(DISTINCT (section || ipc_class || subclass || main_group)) FILTER (WHERE (section || ipc_class || subclass || main_group) IS NOT NULL)) AS v FROM ipc GROUP BY 1) i USING (patent_id)
