-- Organisation names containing the company name ignoring case, other than it.
SELECT disambig_assignee_organization, count(*) AS rows, contains(disambig_assignee_organization, 'Norvale Limited') AS exact_substring
FROM assignee
WHERE disambig_assignee_organization IS NOT NULL AND contains(lower(disambig_assignee_organization), lower('Norvale Limited')) AND disambig_assignee_organization <> 'Norvale Limited'
GROUP BY 1
