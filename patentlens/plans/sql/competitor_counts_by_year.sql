-- Joined rows per competitor and grant year in one CPC group.
SELECT a.disambig_assignee_organization AS assignee, CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, count(*) AS count
FROM assignee a JOIN cpc c USING (patent_id) JOIN patent p USING (patent_id)
WHERE c.cpc_group = 'G06F12/0815' AND a.disambig_assignee_organization IN ('Norvale Limited', 'Veyralux', 'Halvergate Semiconductor LLC')
GROUP BY 1, 2
