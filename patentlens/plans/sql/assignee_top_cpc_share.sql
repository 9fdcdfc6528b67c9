-- Each organisation's five largest CPC groups with their share of its joined rows.
WITH counts AS (
  SELECT a.disambig_assignee_organization AS org, c.cpc_group, count(*) AS count
  FROM assignee a JOIN cpc c USING (patent_id)
  WHERE a.disambig_assignee_organization IS NOT NULL AND c.cpc_group IS NOT NULL
  GROUP BY 1, 2
), totals AS (SELECT org, sum(count) AS total FROM counts GROUP BY 1)
SELECT c.org AS disambig_assignee_organization, CAST(t.total AS BIGINT) AS total,
       list({'cpc_group': c.cpc_group, 'count': c.count, 'share': c.count / t.total} ORDER BY c.count DESC, c.cpc_group) AS top_groups
FROM (SELECT *, row_number() OVER (PARTITION BY org ORDER BY count DESC, cpc_group) AS r FROM counts) c
JOIN totals t USING (org)
WHERE r <= 5
GROUP BY c.org, t.total
