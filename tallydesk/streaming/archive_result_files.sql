WITH pages AS (
    SELECT * FROM night_files WHERE kind = 'results'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY statepostal, file_name, fetched_at)
), texts AS (
    SELECT *, regexp_extract(file_name, '([^/]*)\.txt$', 1) AS feed, array_to_string(
        list_transform(regexp_extract_all(hex(payload), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS content
    FROM pages
), split AS (
    SELECT *, list_transform(string_split(line, ';'), lambda field: nullif(field, '')) AS f
    FROM texts, unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS lines(line, number)
)
SELECT statepostal, feed, fetched_at,
    row_number() OVER (PARTITION BY statepostal, feed, fetched_at ORDER BY file_name, number) AS line_no, landed_at,
    f[2] AS county_id_sos, f[3] AS precinct_id, f[4] AS office_id, f[5] AS seatname,
    f[6] AS district, f[7] AS cand_order, f[8] AS full_name, f[9] AS suffix, f[10] AS incumbent, f[11] AS party,
    f[12] AS precinctsreporting, f[13] AS precinctstotal, f[14] AS votecount, f[15] AS votepct, f[16] AS votes_office
FROM split
WHERE len(f) = 16 AND feed IN (
    'us_senate', 'us_house', 'state_senate', 'state_house', 'high_court', 'district_court', 'county', 'local',
    'school', 'precinct'
)
