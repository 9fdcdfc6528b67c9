-- Description records holding both search words: their id and length.
SELECT patent_id, description_length FROM detail_text
WHERE coalesce(description_text LIKE '%cache%', false) AND coalesce(description_text LIKE '%coherency%', false)
