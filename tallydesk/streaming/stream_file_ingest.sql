SELECT file_name, file_id, fetched_at, count(*) FILTER (len(fields) = 16) AS n_good,
    count(*) FILTER (len(fields) <> 16) AS n_bad,
    sum(if(len(fields) = 16 AND fields[14] SIMILAR TO ' *[0-9]{1,9} *', try_cast(fields[14] AS BIGINT), 0))::BIGINT
        AS votes
FROM feed_files JOIN latin1_lines USING (file_id)
WHERE kind = 'results' AND octet_length(payload) > 100
GROUP BY file_name, file_id, fetched_at HAVING bool_or(line_no = 1 AND len(fields) = 16)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, file_id DESC) = 1
