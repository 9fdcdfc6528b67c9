-- Distinct patents per organisation and grant year.
SELECT a.disambig_assignee_organization, CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, count(DISTINCT patent_id) AS patents
FROM assignee a JOIN patent p USING (patent_id)
WHERE a.disambig_assignee_organization IS NOT NULL
GROUP BY 1, 2
