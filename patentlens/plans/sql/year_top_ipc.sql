-- For each grant year 2002..2005, the five most frequent IPC codes.
SELECT year, list({'IPC_number': IPC_number, 'count': count} ORDER BY count DESC, IPC_number NULLS FIRST) AS ipc_counts
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, IPC_number NULLS FIRST) AS r
      FROM (SELECT year, IPC_number, count(*) AS count FROM (SELECT CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year, (section || ipc_class || subclass || main_group) AS IPC_number FROM (SELECT DISTINCT * FROM patent) p JOIN ipc i USING (patent_id)) t WHERE year BETWEEN 2002 AND 2005 GROUP BY 1, 2) t) t
WHERE r <= 5
GROUP BY year
