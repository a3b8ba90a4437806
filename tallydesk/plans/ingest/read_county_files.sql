SELECT file_id, line_no, json_type(county) IS NOT DISTINCT FROM 'OBJECT' AS well_formed,
    county ->> 'county_name' AS county_name, county ->> 'fips' AS fips, county ->> 'county_id_sos' AS county_id_sos
FROM (
    SELECT file_id, line_no, try_cast(line AS JSON) AS county
    FROM (SELECT file_id, decode(payload, 'replace') AS content FROM feed_files WHERE kind = 'county'),
        unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS lines(line, line_no)
    WHERE line <> ''
)
