WITH totals AS (
    SELECT statepostal, fetched_at, county_id_sos, party, sum(votes)::BIGINT AS precinct_votes
    FROM state_entries
    WHERE feed = 'precinct' AND office_id = '0101' AND party IN ('DFL', 'R') AND county_id_sos IS NOT NULL
    GROUP BY ALL
), timed AS (
    SELECT *, (SELECT max(w.fetched_at) FROM (SELECT DISTINCT fetched_at FROM wire_general) w
        WHERE w.fetched_at <= t.fetched_at) AS wire_at
    FROM totals t
)
SELECT t.*, sum(w.votes)::BIGINT AS wire_votes, (max(precinct_votes) - sum(w.votes))::BIGINT AS vote_gap
FROM timed t
LEFT JOIN coded_counties c USING (statepostal, county_id_sos)
LEFT JOIN wire_general w ON w.fetched_at = wire_at AND w.fipscode = c.fipscode AND w.officename = 'President'
    AND w.unit_level = 'county' AND w.party = if(t.party = 'DFL', 'Dem', 'GOP')
GROUP BY ALL
