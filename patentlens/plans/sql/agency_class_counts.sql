-- Joined rows per funding agency and class code.
SELECT fedagency_name, rpc_num, count(*) AS count FROM gov_interest g JOIN gov_interest_org o USING (patent_id) GROUP BY 1, 2
