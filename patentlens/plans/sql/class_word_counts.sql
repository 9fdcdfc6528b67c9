-- Token occurrences within class R01A02.
SELECT value, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(txt), ' ')) AS value FROM (SELECT concat_ws(' ', abstract, description) AS txt FROM gov_interest g JOIN gov_interest_org o USING (patent_id) WHERE contains(rpc_num, 'R01A02')) t
      WHERE rtrim(txt) <> '') t 
GROUP BY 1
