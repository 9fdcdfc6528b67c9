-- Joined rows per class code and grant year.
SELECT rpc_num, CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, count(*) AS count
FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN (SELECT DISTINCT * FROM patent) p USING (patent_id) GROUP BY 1, 2
