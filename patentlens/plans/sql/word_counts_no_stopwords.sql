-- Token occurrences without the thirteen stop words.
SELECT value, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(txt), ' ')) AS value FROM (SELECT concat_ws(' ', abstract, description) AS txt FROM gov_interest g JOIN gov_interest_org o USING (patent_id) ) t
      WHERE rtrim(txt) <> '') t WHERE value NOT IN ('a','an','the','in','on','at','to','of','for','and','is','as','be')
GROUP BY 1
