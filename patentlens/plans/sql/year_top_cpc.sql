-- For each grant year 2002..2005, the five most frequent CPC groups.
SELECT year, list({'cpc_group': cpc_group, 'count': count} ORDER BY count DESC, cpc_group NULLS FIRST) AS cpc_counts
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, cpc_group NULLS FIRST) AS r
      FROM (SELECT year, cpc_group, count(*) AS count FROM (SELECT CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, c.cpc_group FROM (SELECT DISTINCT * FROM patent) p JOIN cpc c USING (patent_id)) t WHERE year BETWEEN 2002 AND 2005 GROUP BY 1, 2) t) t
WHERE r <= 5
GROUP BY year
