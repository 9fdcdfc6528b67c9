-- Watch-listed ids whose descriptions match some keyword pair by either word.
WITH pairs AS (
  SELECT list_name, line_no, parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT list_name, line_no,
               string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A02') t
)
SELECT DISTINCT patent_id FROM detail_text d JOIN patent_ids USING (patent_id)
JOIN pairs k ON coalesce(d.description_text LIKE '%' || k.wordA || '%', false) OR coalesce(d.description_text LIKE '%' || k.wordB || '%', false)
