WITH in_force AS (
    SELECT * FROM feed_files
    WHERE kind IN ('city', 'school', 'question', 'precinct') AND octet_length(payload) > 100
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT file_name, line_no, kind, statepostal, fields AS field_values,
    CASE kind WHEN 'question' THEN fields[1] || fields[2] || fields[4] WHEN 'precinct' THEN fields[1] || fields[2]
    END AS lookup_key
FROM in_force JOIN latin1_lines USING (file_id)
WHERE len(fields) = CASE kind WHEN 'question' THEN 7 WHEN 'precinct' THEN 10 ELSE 4 END
