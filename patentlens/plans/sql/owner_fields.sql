WITH dates AS (
    SELECT patent_id, max(CASE WHEN regexp_full_match(trim(patent_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                               THEN try_cast(trim(patent_date) AS DATE) END) AS patent_date
    FROM patent GROUP BY patent_id
)
SELECT disambig_assignee_organization, cpc_subclass, count(DISTINCT patent_id) AS patents, max(patent_date) AS last_date
FROM dates JOIN assignee USING (patent_id) JOIN cpc USING (patent_id)
WHERE disambig_assignee_organization IS NOT NULL AND cpc_subclass IS NOT NULL
GROUP BY ALL
