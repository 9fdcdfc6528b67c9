-- Keyword-list lines parsed into word pairs.
WITH pairs AS (
  SELECT list_name, line_no, parts[1] AS wordA, CASE WHEN len(parts) >= 2 THEN parts[2] END AS wordB
  FROM (SELECT list_name, line_no,
               string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ',') AS parts
        FROM keyword_lines ) t
)
SELECT list_name, line_no, wordA, wordB FROM pairs
