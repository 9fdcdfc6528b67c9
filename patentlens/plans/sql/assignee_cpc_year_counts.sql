-- A company's joined rows per CPC group and grant year.
SELECT c.cpc_group, CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, count(*) AS count
FROM assignee a JOIN cpc c USING (patent_id) JOIN patent p USING (patent_id)
WHERE contains(a.disambig_assignee_organization, 'Norvale Limited')
GROUP BY 1, 2
