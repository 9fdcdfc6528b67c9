-- Joined rows whose class equals R01A02, flagged 1.
SELECT *, 1 AS "expiration time" FROM gov_interest g JOIN gov_interest_org o USING (patent_id) WHERE rpc_num = 'R01A02'
