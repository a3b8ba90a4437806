-- The terms that all cross-check statements are written in. Each statement follows this WITH clause.
WITH state_lines AS (
    SELECT DISTINCT * FROM state_results
), typed_lines AS (
    SELECT * REPLACE (
            if(precinctsreporting SIMILAR TO ' *[0-9]{1,9} *', try_cast(precinctsreporting AS BIGINT), NULL)
                AS precinctsreporting,
            if(precinctstotal SIMILAR TO ' *[0-9]{1,9} *', try_cast(precinctstotal AS BIGINT), NULL) AS precinctstotal,
            if(votecount SIMILAR TO ' *[0-9]{1,9} *', try_cast(votecount AS BIGINT), NULL) AS votecount,
            if(votes_office SIMILAR TO ' *[0-9]{1,9} *', try_cast(votes_office AS BIGINT), NULL) AS votes_office,
            if(votepct SIMILAR TO ' *[0-9]{1,9}(\.[0-9]+)? *', try_cast(votepct AS DOUBLE), NULL) AS votepct
        ),
        votecount AS votecount_text, precinctsreporting AS reporting_text
    FROM state_lines
), local_feeds(feed_no, feed, officename) AS (
    VALUES (1, 'high_court', 'Supreme and Appeals Court'), (2, 'district_court', 'District Court'),
        (3, 'county', 'County'), (4, 'local', 'Local'), (5, 'school', 'School')
), local_lines AS (
    SELECT *, (1000 * precinctsreporting // nullif(precinctstotal, 0) + 5) // 10 / 100 AS precinctsreportingpct
    FROM typed_lines JOIN local_feeds USING (feed)
), state_downloads AS (
    SELECT statepostal, feed, fetched_at, count(*) AS n_lines,
        sum(length(concat(
            statepostal, county_id_sos, precinct_id, office_id, seatname, district, cand_order, full_name, suffix,
            incumbent, party, precinctsreporting, precinctstotal, votecount, votepct, votes_office
        )) + 16)::BIGINT - 1 AS n_chars,
        lag(fetched_at) OVER in_feed AS previous_at, lead(fetched_at) OVER in_feed AS next_at
    FROM state_lines
    GROUP BY statepostal, feed, fetched_at
    WINDOW in_feed AS (PARTITION BY statepostal, feed ORDER BY fetched_at)
), state_entries AS (
    SELECT *, row_number() OVER ballot AS place, first(seatname) OVER ballot AS race_seat,
        first(precinctsreporting) OVER ballot AS race_reporting, first(precinctstotal) OVER ballot AS race_precincts
    FROM (
        SELECT *, coalesce(votecount, 0) AS votes,
            to_json([statepostal, feed, county_id_sos, precinct_id, office_id, district])::VARCHAR AS race
        FROM typed_lines
        QUALIFY line_no = max(line_no) OVER (PARTITION BY race, cand_order, fetched_at)
    )
    WINDOW ballot AS (PARTITION BY race, fetched_at ORDER BY votecount DESC NULLS LAST, line_no)
), state_current AS (
    SELECT * FROM state_entries QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY statepostal, feed)
), printed_entries AS (
    SELECT *, row_number() OVER (PARTITION BY race ORDER BY place) AS place_no,
        first(line_no) OVER (PARTITION BY race ORDER BY place) AS first_line,
        round_even(coalesce(votepct, 0), 0)::BIGINT AS pct
    FROM state_current
    WHERE place = 1 OR full_name IS DISTINCT FROM 'WRITE-IN'
    QUALIFY count(*) OVER (PARTITION BY race) > 1
), printed_answers AS (
    SELECT *, row_number() OVER (PARTITION BY race ORDER BY name_place) AS place_no,
        first(line_no) OVER (PARTITION BY race ORDER BY name_place) AS first_line,
        CASE full_name WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' ELSE full_name END AS answer,
        round_even(coalesce(votepct, 0), 0)::BIGINT AS pct
    FROM (
        SELECT *, row_number() OVER (PARTITION BY race ORDER BY full_name DESC NULLS LAST, line_no) AS name_place
        FROM state_current WHERE contains(race_seat, 'QUESTION')
    )
    WHERE name_place = 1 OR full_name IS DISTINCT FROM 'WRITE-IN'
    QUALIFY count(*) OVER (PARTITION BY race) > 1
), coded_counties AS (
    SELECT * FROM county_lookup QUALIFY fipscode = min(fipscode) OVER (PARTITION BY statepostal, county_id_sos)
), metro_cities AS (
    SELECT statepostal, fips_code AS district, list(county_id_sos) AS counties,
        replace(arg_min(location_name, line_no), 'City of ', '') AS place_name
    FROM city_lookup JOIN county_lookup USING (statepostal, county_id_sos)
    WHERE metro GROUP BY statepostal, fips_code HAVING place_name IS NOT NULL
), metro_school_races AS (
    SELECT race, arg_min(s.location_name, s.line_no) AS place_name
    FROM state_current r
    JOIN school_lookup s ON s.statepostal = r.statepostal AND CASE
        WHEN contains(race_seat, '(SSD #1)') THEN s.location_name = 'VELMORA'
        ELSE s.location_name <> 'VELMORA' AND s.school_dist_num = r.district
    END
    JOIN county_lookup c ON c.statepostal = s.statepostal AND c.county_id_sos = s.county_id_sos AND c.metro
    WHERE feed = 'school' AND place = 1 GROUP BY race
), worded_questions AS (
    SELECT *, 'Question ' || nullif(regexp_extract(question_num, 'QUESTION (\d+)', 1), '') || ': '
        || replace(replace(question_body, '^', ';'), '&bull;', '•') AS question
    FROM question_lookup
), precinct_tickets AS (
    SELECT statepostal, county_id_sos, precinct_id,
        sum(if(office_id = '0101' AND party = 'DFL', votes, 0)) AS president_dem,
        sum(if(office_id = '0101' AND party IN ('DFL', 'R'), votes, 0)) AS president_votes,
        sum(if(office_id = '0102' AND party = 'DFL', votes, 0)) AS senate_dem,
        sum(if(office_id = '0102' AND party IN ('DFL', 'R'), votes, 0)) AS senate_votes,
        president_dem / nullif(president_votes, 0) AS president_share,
        senate_dem / nullif(senate_votes, 0) AS senate_share
    FROM state_current
    WHERE feed = 'precinct' AND county_id_sos IS NOT NULL AND precinct_id IS NOT NULL
    GROUP BY statepostal, county_id_sos, precinct_id
), wire_records AS (
    SELECT DISTINCT *, CASE
        WHEN lastupdated SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z'
        THEN try_cast(rtrim(lastupdated, 'Z') AS TIMESTAMP)
    END AS updated_at
    FROM wire_results
), wire_entries AS (
    SELECT * REPLACE (
            incumbent IS TRUE AS incumbent, uncontested IS TRUE AS uncontested, winner IS TRUE AS winner,
            if(isfinite(votepct), votepct, NULL) AS votepct,
            if(isfinite(precinctsreportingpct), precinctsreportingpct, NULL) AS precinctsreportingpct
        ),
        coalesce(votecount, 0) AS votes, fetched_at = max(fetched_at) OVER (PARTITION BY election) AS is_newest
    FROM wire_records
    QUALIFY record_no = max(record_no) OVER (PARTITION BY election, fetched_at, raceid, reportingunitid, candidateid)
), wire_general AS (
    SELECT * FROM wire_entries WHERE election = 'general'
), wire_current AS (
    SELECT * FROM wire_general WHERE is_newest
), presidential_areas AS (
    SELECT fetched_at, is_newest, unit_level, if(unit_level = 'county', fipscode, statepostal) AS area_id,
        sum(votes) FILTER (last_name = 'Tervane')::BIGINT AS dem_votes,
        sum(votes) FILTER (last_name = 'Okravel')::BIGINT AS gop_votes,
        coalesce(dem_votes, 0) - coalesce(gop_votes, 0) AS dem_lead, sum(votes)::BIGINT AS total_votes
    FROM wire_general WHERE officename = 'President' GROUP BY 1, 2, 3, 4
), latin1_files AS (
    SELECT *, array_to_string(
        list_transform(regexp_extract_all(hex(payload), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS content
    FROM feed_files WHERE kind IN ('results', 'city', 'school', 'question', 'precinct')
), latin1_lines AS (
    SELECT file_id, line_no, line, string_split(line, ';') AS fields
    FROM latin1_files, unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS lines(line, line_no)
    WHERE line <> ''
), json_files AS (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS document FROM feed_files WHERE kind IN ('wire', 'topology')
), wire_file_records AS (
    SELECT r, fetched_at, file_id, record_no,
        try_cast(r ->> 'raceid' AS BIGINT) AS raceid, try_cast(r ->> 'candidateid' AS BIGINT) AS candidateid,
        r ->> 'officename' AS officename, r ->> 'seatname' AS seatname, r ->> 'statepostal' AS statepostal,
        r ->> 'level' AS unit_level, r ->> 'fipscode' AS fipscode, r ->> 'first' AS first_name,
        r ->> 'last' AS last_name, r ->> 'party' AS party,
        try_cast(r ->> 'incumbent' AS BOOLEAN) AS incumbent, try_cast(r ->> 'uncontested' AS BOOLEAN) AS uncontested,
        try_cast(r ->> 'votecount' AS BIGINT) AS votecount, try_cast(r ->> 'votepct' AS DOUBLE) AS votepct,
        try_cast(r ->> 'electwon' AS BIGINT) AS electwon, try_cast(r ->> 'winner' AS BOOLEAN) AS winner,
        try_cast(r ->> 'precinctsreporting' AS BIGINT) AS precinctsreporting,
        try_cast(r ->> 'precinctstotal' AS BIGINT) AS precinctstotal,
        try_cast(r ->> 'precinctsreportingpct' AS DOUBLE) AS precinctsreportingpct, r ->> 'lastupdated' AS lastupdated
    FROM json_files, unnest(json_extract(document, '$[*]')) WITH ORDINALITY AS records(r, record_no)
    WHERE kind = 'wire' AND json_type(document) = 'ARRAY'
    QUALIFY bool_and(json_type(r) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY file_id)
), map_shapes AS (
    SELECT file_id, layer, shape_no, shape ->> 'id' AS area_id, shape ->> 'type' AS geom_type,
        coalesce(shape ->> '$.properties.name', shape ->> '$.properties.NAME') AS area_name, shape -> 'arcs' AS arcs
    FROM json_files, (VALUES ('counties'), ('states')) AS layers(layer),
        unnest(try_cast(document -> 'objects' -> layer -> 'geometries' AS JSON[])) WITH ORDINALITY AS s(shape, shape_no)
    WHERE kind = 'topology' AND json_type(document) = 'OBJECT'
)
