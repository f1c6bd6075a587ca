-- Every object with its text, if that is one JSON object.
SELECT object_path, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document
FROM (SELECT object_path, try(decode(file_bytes)) AS text FROM lake_objects)
