-- Claim-count statistics per grant year and patent type over distinct grant records with a readable date.
SELECT year, patent_type, count(*) AS records, count(claims) AS with_claims, min(claims) AS min_claims,
       avg(claims) AS mean_claims, max(claims) AS max_claims, sum(claims) AS total_claims
FROM (SELECT CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN CAST(year(try_strptime(trim(patent_date), '%Y-%m-%d')) AS INTEGER) END AS year,
             patent_type, CAST(num_claims AS BIGINT) AS claims
      FROM (SELECT DISTINCT * FROM patent) p) t
WHERE year IS NOT NULL
GROUP BY 1, 2
