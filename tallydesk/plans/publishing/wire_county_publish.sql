WITH kept AS (
    SELECT fetched_at AS version_at, record_no,
        officename, statepostal, first_name, last_name, party, uncontested, incumbent, votecount, votepct,
        winner, unit_level, precinctsreporting, precinctstotal, precinctsreportingpct, seatname, fipscode,
        reportingunitid, reportingunitname, lastupdated
    FROM wire_records
    WHERE election = 'general' AND unit_level IN ('state', 'county') AND officename IN ('President', 'U.S. Senate')
), versions AS (
    SELECT statepostal, version_at, to_json(list(shown ORDER BY record_no)) AS content
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (version_at, record_no))) AS shown FROM kept)
    GROUP BY statepostal, version_at HAVING first(unit_level ORDER BY record_no) = 'state'
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY statepostal ORDER BY version_at)
)
SELECT * FROM kept SEMI JOIN versions USING (statepostal, version_at)
