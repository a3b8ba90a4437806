WITH kept AS (
    SELECT fetched_at AS version_at, record_no,
        officename, statepostal, first_name, last_name, party, uncontested, electwon AS electvotes, votecount,
        votepct, winner, unit_level, precinctsreporting, precinctstotal, precinctsreportingpct, seatname,
        fipscode, lastupdated
    FROM wire_records
    WHERE election = 'general' AND unit_level IN ('state', 'national') AND NOT contains(officename, 'Court')
), versions AS (
    SELECT version_at, to_json(list(shown ORDER BY record_no)) AS content
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (version_at, record_no))) AS shown FROM kept)
    GROUP BY version_at HAVING first(unit_level ORDER BY record_no) = 'national'
    QUALIFY content IS DISTINCT FROM lag(content) OVER (ORDER BY version_at)
)
SELECT * FROM kept SEMI JOIN versions USING (version_at)
