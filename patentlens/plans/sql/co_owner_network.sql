-- Organisations with joint patents, and all that each can reach over partners.
WITH RECURSIVE owners AS (
  SELECT DISTINCT patent_id, disambig_assignee_organization AS org FROM assignee WHERE disambig_assignee_organization IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.org, b.org AS partner FROM owners a JOIN owners b USING (patent_id) WHERE a.org <> b.org
), reach(org, other) AS (
  SELECT org, org FROM pairs UNION SELECT r.org, p.partner FROM reach r JOIN pairs p ON r.other = p.org
), named AS (
  SELECT org, min(other) AS network, count(*) AS network_size FROM reach GROUP BY org
)
SELECT org, count(*) AS partners, any_value(network), any_value(network_size) FROM pairs JOIN named USING (org) GROUP BY org
