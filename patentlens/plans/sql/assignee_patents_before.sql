-- A company's owner x patent rows granted before 2005, every column.
SELECT * FROM assignee a JOIN patent p USING (patent_id)
WHERE contains(a.disambig_assignee_organization, 'Norvale Limited') AND CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END < 2005
