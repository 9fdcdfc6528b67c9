-- Per grant year, joined rows where both terms occur.
SELECT CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, count(*) AS count
FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN (SELECT DISTINCT * FROM patent) p USING (patent_id) WHERE coalesce(strpos(abstract, 'cache') > 0 OR strpos(description, 'cache') > 0, false) AND coalesce(strpos(abstract, 'coherency') > 0 OR strpos(description, 'coherency') > 0, false) GROUP BY 1
