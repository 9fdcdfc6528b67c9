-- Joined rows per CPC group and grant year, with the group's first year.
WITH counts AS (
  SELECT c.cpc_group, p.year, count(*) AS count
  FROM (SELECT patent_id,
               CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year
        FROM (SELECT DISTINCT * FROM patent) d) p
  JOIN cpc c USING (patent_id)
  WHERE p.year IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cpc_group, (SELECT min(b.year) FROM counts b WHERE b.cpc_group IS NOT DISTINCT FROM a.cpc_group) AS first_year,
       a.year, a.count
FROM counts a
