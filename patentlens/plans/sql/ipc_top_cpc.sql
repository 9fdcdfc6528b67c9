-- For every IPC code, the five CPC groups co-occurring most over one company's patents.
SELECT IPC_number, list({'cpc_group': cpc_group, 'count': count} ORDER BY count DESC, cpc_group NULLS FIRST) AS cpc_counts
FROM (SELECT *, row_number() OVER (PARTITION BY IPC_number ORDER BY count DESC, cpc_group NULLS FIRST) AS r
      FROM (SELECT (section || ipc_class || subclass || main_group) AS IPC_number, c.cpc_group, count(*) AS count FROM (SELECT DISTINCT patent_id FROM assignee WHERE contains(disambig_assignee_organization, 'Norvale Limited')) s JOIN cpc c USING (patent_id) JOIN ipc i USING (patent_id) GROUP BY 1, 2) t) t
WHERE r <= 5
GROUP BY IPC_number
