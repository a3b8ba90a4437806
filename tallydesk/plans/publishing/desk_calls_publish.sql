WITH altered AS (
    SELECT r.* REPLACE (if(d.is_uncalled, false, r.winner) AS winner), r.winner AS wire_winner,
        coalesce(r.last_name = d.named, false) AS manual_winner
    FROM wire_records r LEFT JOIN (
        SELECT statepostal, raceid, fetched_at, bool_or(kind = 'uncall') AS is_uncalled,
            last(target_name ORDER BY entered_at, override_id) FILTER (kind = 'winner') AS named
        FROM desk_overrides JOIN (SELECT DISTINCT fetched_at FROM wire_records) ON entered_at <= fetched_at
        GROUP BY statepostal, raceid, fetched_at
    ) d USING (statepostal, raceid, fetched_at)
    WHERE election = 'general'
), records AS (
    SELECT *, to_json(struct_pack(
        officename, statepostal, first_name, last_name, party, uncontested, votecount, votepct, winner, unit_level,
        precinctsreporting, precinctstotal, precinctsreportingpct, seatname, fipscode, lastupdated, manual_winner
    )) AS common, to_json(struct_pack(incumbent, reportingunitid, reportingunitname)) AS by_unit
    FROM altered
), kept AS (
    SELECT 'wire_national_publish' AS product, 'US' AS area, 'national' AS opening,
        concat(common, electwon) AS watched, *
    FROM records WHERE unit_level IN ('state', 'national') AND NOT contains(officename, 'Court')
    UNION ALL
    SELECT 'wire_statewide_publish', statepostal, 'state', concat(common, by_unit, electwon), *
    FROM records WHERE NOT contains(officename, 'U.S. House') AND officename NOT IN ('U.S. Senate', 'President')
    UNION ALL
    SELECT 'wire_county_publish', statepostal, 'state', concat(common, by_unit), *
    FROM records WHERE unit_level IN ('state', 'county') AND officename IN ('U.S. Senate', 'President')
), versions AS (
    SELECT product, area, fetched_at, to_json(list(watched ORDER BY record_no)) AS content
    FROM kept GROUP BY product, area, fetched_at HAVING first(unit_level = opening ORDER BY record_no)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product, area ORDER BY fetched_at)
)
SELECT product, area, fetched_at AS version_at, record_no,
    raceid, reportingunitid, statepostal, officename, last_name, votecount, wire_winner, winner, manual_winner
FROM kept SEMI JOIN versions USING (product, area, fetched_at)
