-- Joined government-interest rows per research class code.
SELECT rpc_num, count(*) AS count FROM gov_interest g JOIN gov_interest_org o USING (patent_id) GROUP BY 1
