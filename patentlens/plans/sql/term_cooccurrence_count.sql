-- Joined rows where both terms occur in abstract or description.
SELECT count(*) AS count FROM gov_interest g JOIN gov_interest_org o USING (patent_id) WHERE coalesce(strpos(abstract, 'cache') > 0 OR strpos(description, 'cache') > 0, false) AND coalesce(strpos(abstract, 'coherency') > 0 OR strpos(description, 'coherency') > 0, false)
