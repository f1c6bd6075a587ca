SELECT upload_id, (n - 1)::INT AS pos, filename,
       CASE WHEN contains(filename, '.')
            THEN translate(string_split(filename, '.')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       END AS file_extension,
       coalesce(file_extension IN ('xml', 'xlsx'), false) AS allowed
FROM (SELECT DISTINCT upload_id, generate_subscripts(files, 1) AS n, unnest(files).filename AS filename FROM feed_uploads)
