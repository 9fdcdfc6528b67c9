-- Per organisation, its distinct patents with a government-interest record.
SELECT disambig_assignee_organization, count(DISTINCT patent_id) AS patents
FROM assignee WHERE disambig_assignee_organization IS NOT NULL AND patent_id IN (SELECT patent_id FROM gov_interest)
GROUP BY 1
