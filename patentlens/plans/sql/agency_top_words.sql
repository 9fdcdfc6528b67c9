-- The ten most frequent non-stop, non-empty words of each funding agency's joined records.
WITH counts AS (
  SELECT fedagency_name, value, count(*) AS count
  FROM (SELECT o.fedagency_name, unnest(string_split(rtrim(txt), ' ')) AS value
        FROM (SELECT patent_id, concat_ws(' ', abstract, description) AS txt FROM gov_interest) g
        JOIN gov_interest_org o USING (patent_id)
        WHERE rtrim(txt) <> '') t
  WHERE value <> '' AND value NOT IN ('a','an','the','in','on','at','to','of','for','and','is','as','be')
  GROUP BY 1, 2
)
SELECT fedagency_name, list({'value': value, 'count': count} ORDER BY count DESC, value) AS top_words
FROM (SELECT *, row_number() OVER (PARTITION BY fedagency_name ORDER BY count DESC, value) AS r FROM counts) c
WHERE r <= 10
GROUP BY fedagency_name
