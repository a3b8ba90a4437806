WITH pages AS (
    SELECT * FROM night_files WHERE kind = 'wire'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY statepostal, file_name, fetched_at)
), documents AS (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS document FROM pages WHERE starts_with(file_name, '2020-11-03/')
), records AS (
    SELECT file_name, 'general' AS election, fetched_at, number AS record_no, landed_at,
        try_cast(r ->> 'raceid' AS BIGINT) AS raceid, r ->> 'reportingunitid' AS reportingunitid,
        try_cast(r ->> 'candidateid' AS BIGINT) AS candidateid, r ->> 'officename' AS officename,
        r ->> 'seatname' AS seatname, r ->> 'statepostal' AS statepostal, r ->> 'statename' AS statename,
        r ->> 'level' AS unit_level, r ->> 'reportingunitname' AS reportingunitname, r ->> 'fipscode' AS fipscode,
        r ->> 'first' AS first_name, r ->> 'last' AS last_name, r ->> 'party' AS party,
        try_cast(r ->> 'incumbent' AS BOOLEAN) AS incumbent, try_cast(r ->> 'uncontested' AS BOOLEAN) AS uncontested,
        try_cast(r ->> 'votecount' AS BIGINT) AS votecount, try_cast(r ->> 'votepct' AS DOUBLE) AS votepct,
        try_cast(r ->> 'electwon' AS BIGINT) AS electwon, try_cast(r ->> 'winner' AS BOOLEAN) AS winner,
        try_cast(r ->> 'precinctsreporting' AS BIGINT) AS precinctsreporting,
        try_cast(r ->> 'precinctstotal' AS BIGINT) AS precinctstotal,
        try_cast(r ->> 'precinctsreportingpct' AS DOUBLE) AS precinctsreportingpct, r ->> 'lastupdated' AS lastupdated
    FROM documents, unnest(json_extract(document, '$[*]')) WITH ORDINALITY AS elements(r, number)
    WHERE json_type(document) = 'ARRAY'
    QUALIFY bool_and(json_type(r) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY file_id)
)
SELECT * EXCLUDE (file_name)
    REPLACE (row_number() OVER (PARTITION BY fetched_at ORDER BY file_name, record_no) AS record_no)
FROM records
WHERE COLUMNS(['raceid', 'reportingunitid', 'candidateid', 'officename', 'statepostal', 'unit_level']) IS NOT NULL
