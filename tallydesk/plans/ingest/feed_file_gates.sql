WITH widths(kind, n_fields) AS (
    VALUES ('results', 16), ('city', 4), ('school', 4), ('question', 7), ('precinct', 10)
), tested AS (
    SELECT f.file_id, f.file_name, f.fetched_at, f.payload, coalesce(octet_length(f.payload), 0) AS n_bytes,
        CASE
            WHEN n_fields IS NOT NULL THEN len(string_split(split_part(content, chr(10), 1), ';')) = n_fields
            WHEN f.kind = 'wire' THEN json_type(document) = 'ARRAY' AND (document ->> '$[0].level') = 'state'
            ELSE starts_with(hex(f.payload), '7B')
        END IS TRUE AS is_expected
    FROM feed_files f
    LEFT JOIN widths USING (kind) LEFT JOIN latin1_files USING (file_id) LEFT JOIN json_files USING (file_id)
)
SELECT file_id, file_name, n_bytes, if(payload = lag(payload) OVER in_file, 'unchanged', 'changed') AS outcome,
    lag(file_id) OVER in_file AS compared_with
FROM tested WHERE n_bytes > 100 AND is_expected
WINDOW in_file AS (PARTITION BY file_name ORDER BY fetched_at, file_id)
UNION ALL
SELECT file_id, file_name, n_bytes, if(n_bytes <= 100, 'short', 'unexpected'), NULL
FROM tested WHERE n_bytes <= 100 OR NOT is_expected
