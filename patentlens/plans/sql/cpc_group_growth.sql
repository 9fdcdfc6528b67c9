-- Joined rows per CPC group and grant year, the previous calendar year's count and the change.
WITH counts AS (
  SELECT c.cpc_group, y AS year, count(*) AS count
  FROM (SELECT patent_id,
               CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS y
        FROM (SELECT DISTINCT * FROM patent) d) p
  JOIN cpc c USING (patent_id)
  WHERE y IS NOT NULL AND c.cpc_group IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cpc_group, a.year, a.count, CAST(coalesce(b.count, 0) AS BIGINT) AS previous,
       a.count - coalesce(b.count, 0) AS change
FROM counts a LEFT JOIN counts b ON a.cpc_group = b.cpc_group AND b.year = a.year - 1
