-- Token occurrences within each research class that has a keyword list.
SELECT class, value, count(*) AS count
FROM (SELECT class, unnest(string_split(rtrim(txt), ' ')) AS value
      FROM (SELECT k.class, concat_ws(' ', abstract, description) AS txt
            FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN (SELECT DISTINCT list_name AS class FROM keyword_lines) k ON contains(g.rpc_num, k.class)) t
      WHERE rtrim(txt) <> '') t
GROUP BY 1, 2
