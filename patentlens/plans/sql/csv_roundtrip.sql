-- Government-interest records, unchanged by writing them as CSV and reading them back.
SELECT patent_id, rpc_num, title, abstract, description
FROM gov_interest
