-- Joined rows with a flag: 1 where the class equals R01A02, else 2.
SELECT *, CASE WHEN rpc_num = 'R01A02' THEN 1 ELSE 2 END AS "expiration time" FROM gov_interest g JOIN gov_interest_org o USING (patent_id)
