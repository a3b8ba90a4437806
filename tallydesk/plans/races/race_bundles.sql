SELECT statepostal, feed, county_id_sos, precinct_id, office_id, district,
    row_number() OVER (PARTITION BY statepostal, feed ORDER BY min(line_no)) AS race_no,
    max(race_seat) AS seatname, max(race_reporting) AS precinctsreporting, max(race_precincts) AS precinctstotal,
    coalesce(list(struct_pack(full_name, party, votecount, votepct) ORDER BY place) FILTER (full_name <> ''), [])
        AS candidates
FROM state_current GROUP BY statepostal, feed, county_id_sos, precinct_id, office_id, district
