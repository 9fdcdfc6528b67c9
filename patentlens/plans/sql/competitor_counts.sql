-- Joined rows per competitor (exact name) in one CPC group, zero when none.
SELECT n.assignee, CAST(coalesce(k.count, 0) AS BIGINT) AS count
FROM (VALUES (0, 'Norvale Limited'), (1, 'Veyralux'), (2, 'Halvergate Semiconductor LLC')) n(idx, assignee)
LEFT JOIN (SELECT a.disambig_assignee_organization AS assignee, count(*) AS count FROM assignee a JOIN cpc c USING (patent_id) JOIN patent p USING (patent_id)
           WHERE c.cpc_group = 'G06F12/0815' GROUP BY 1) k USING (assignee)
