-- A company's owner x patent rows before 2005 nested per grant year.
SELECT year,
       list({'patent_id': patent_id, 'disambig_assignee_organization': disambig_assignee_organization, 'patent_date': patent_date}
            ORDER BY patent_date DESC, patent_id, disambig_assignee_organization) AS grouped_data,
       count(*) AS count
FROM (SELECT patent_id, a.disambig_assignee_organization, p.patent_date, CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year
      FROM assignee a JOIN patent p USING (patent_id)
      WHERE contains(a.disambig_assignee_organization, 'Norvale Limited')) t
WHERE year < 2005
GROUP BY year
