WITH pages AS (
    SELECT *, regexp_extract(file_name, '([^/]*)\.txt$', 1) AS feed, array_to_string(
        list_transform(regexp_extract_all(hex(payload), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS content
    FROM night_files WHERE kind = 'results'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY statepostal, file_name, fetched_at)
), newest AS (
    SELECT statepostal, feed, fetched_at FROM pages
    WHERE feed IN ('us_senate', 'us_house', 'state_senate', 'state_house', 'precinct')
        OR feed IN (SELECT feed FROM local_feeds)
    GROUP BY statepostal, feed, fetched_at HAVING sum(octet_length(payload)) > 100
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY statepostal, feed)
), split AS (
    SELECT statepostal || '_' || feed || '.txt' AS whole_file, line,
        row_number() OVER (PARTITION BY statepostal, feed ORDER BY file_name, number) AS line_no,
        if(len(string_split(line, ';')) = 16, [nullif(field, '') FOR field IN string_split(line, ';')], NULL) AS f
    FROM pages JOIN newest USING (statepostal, feed, fetched_at),
        unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS lines(line, number)
    WHERE line <> ''
), counted AS (
    SELECT *, [if(field SIMILAR TO ' *[0-9]{1,9} *', try_cast(field AS BIGINT), NULL) FOR field IN f] AS n FROM split
)
SELECT whole_file AS file_name, line_no, f[1] AS statepostal, f[2] AS county_id_sos, f[3] AS precinct_id,
    f[4] AS office_id, f[5] AS seatname, f[6] AS district, f[7] AS cand_order, f[8] AS full_name, f[9] AS suffix,
    f[10] AS incumbent, f[11] AS party, n[12] AS precinctsreporting, n[13] AS precinctstotal, n[14] AS votecount,
    if(f[15] SIMILAR TO ' *[0-9]{1,9}(\.[0-9]+)? *', try_cast(f[15] AS DOUBLE), NULL) AS votepct, n[16] AS votes_office,
    if(f IS NULL, line, NULL) AS bad_line
FROM counted
