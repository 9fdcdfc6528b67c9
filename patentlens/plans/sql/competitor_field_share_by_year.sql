-- Each named competitor's share of one CPC group's joined rows per grant year.
WITH field AS (
  SELECT a.disambig_assignee_organization AS org,
         CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year
  FROM assignee a JOIN cpc c USING (patent_id) JOIN patent p USING (patent_id)
  WHERE c.cpc_group = 'G06F12/0815'
)
SELECT n.assignee, f.year, count(*) FILTER (f.org = n.assignee) AS count, count(*) AS total,
       count(*) FILTER (f.org = n.assignee) / count(*) AS share
FROM field f, (SELECT unnest(['Norvale Limited', 'Veyralux', 'Halvergate Semiconductor LLC']) AS assignee) n
GROUP BY n.assignee, f.year
