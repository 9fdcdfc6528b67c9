-- The ten most frequent non-stop words of each keyword-list class.
SELECT class, list({'value': value, 'count': count} ORDER BY count DESC, value) AS top_words
FROM (SELECT *, row_number() OVER (PARTITION BY class ORDER BY count DESC, value) AS r
      FROM (SELECT class, value, count(*) AS count
FROM (SELECT class, unnest(string_split(rtrim(txt), ' ')) AS value
      FROM (SELECT k.class, concat_ws(' ', abstract, description) AS txt
            FROM gov_interest g JOIN gov_interest_org o USING (patent_id) JOIN (SELECT DISTINCT list_name AS class FROM keyword_lines) k ON contains(g.rpc_num, k.class)) t
      WHERE rtrim(txt) <> '') t
GROUP BY 1, 2) c
      WHERE value <> '' AND value NOT IN ('a','an','the','in','on','at','to','of','for','and','is','as','be')) t
WHERE r <= 10
GROUP BY class
