-- Watch-listed ids with descriptions, if any keyword pair matched any of them.
WITH pairs AS (
  SELECT list_name, line_no, parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT list_name, line_no,
               string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines WHERE list_name = 'R01A02') t
),
rows AS (SELECT * FROM detail_text d JOIN patent_ids USING (patent_id))
SELECT DISTINCT patent_id FROM rows
WHERE EXISTS (SELECT 1 FROM rows d JOIN pairs k ON coalesce(d.description_text LIKE '%' || k.wordA || '%', false) OR coalesce(d.description_text LIKE '%' || k.wordB || '%', false))
