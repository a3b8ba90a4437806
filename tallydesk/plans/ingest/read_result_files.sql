SELECT file_id, line_no, f[1] AS statepostal, f[2] AS county_id_sos, f[3] AS precinct_id, f[4] AS office_id,
    f[5] AS seatname, f[6] AS district, f[7] AS cand_order, f[8] AS full_name, f[9] AS suffix,
    f[10] AS incumbent, f[11] AS party,
    if(f[12] SIMILAR TO ' *[0-9]{1,9} *', try_cast(f[12] AS BIGINT), NULL) AS precinctsreporting,
    if(f[13] SIMILAR TO ' *[0-9]{1,9} *', try_cast(f[13] AS BIGINT), NULL) AS precinctstotal,
    if(f[14] SIMILAR TO ' *[0-9]{1,9} *', try_cast(f[14] AS BIGINT), NULL) AS votecount,
    if(f[15] SIMILAR TO ' *[0-9]{1,9}(\.[0-9]+)? *', try_cast(f[15] AS DOUBLE), NULL) AS votepct,
    if(f[16] SIMILAR TO ' *[0-9]{1,9} *', try_cast(f[16] AS BIGINT), NULL) AS votes_office,
    if(f IS NULL, line, NULL) AS bad_line
FROM (
    SELECT *, if(len(fields) = 16, list_transform(fields, lambda field: nullif(field, '')), NULL) AS f
    FROM latin1_lines JOIN feed_files USING (file_id) WHERE kind = 'results'
)
