-- Joined rows per competitor in one CPC group where the owner name contains it.
SELECT n.assignee, CAST(coalesce(k.count, 0) AS BIGINT) AS count
FROM (VALUES (0, 'Norvale Limited'), (1, 'Veyralux'), (2, 'Halvergate Semiconductor LLC')) n(idx, assignee)
LEFT JOIN (SELECT n2.assignee, count(*) AS count
           FROM assignee a JOIN cpc c USING (patent_id) JOIN patent p USING (patent_id) JOIN (VALUES (0, 'Norvale Limited'), (1, 'Veyralux'), (2, 'Halvergate Semiconductor LLC')) n2(idx, assignee) ON contains(a.disambig_assignee_organization, n2.assignee)
           WHERE c.cpc_group = 'G06F12/0815' GROUP BY 1) k USING (assignee)
