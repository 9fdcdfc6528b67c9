-- Joined rows whose class field contains R01A02.
SELECT * FROM gov_interest g JOIN gov_interest_org o USING (patent_id) WHERE contains(rpc_num, 'R01A02')
