-- Watch-list ids with the list they came from.
SELECT patent_id, list_name FROM patent_ids
