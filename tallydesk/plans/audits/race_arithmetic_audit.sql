SELECT statepostal, feed, county_id_sos, precinct_id, office_id, district, fetched_at,
    sum(votes)::BIGINT AS sum_votes, stated AS votes_office, count(votecount) < count(*) AS unreadable_count,
    stated IS DISTINCT FROM sum_votes AS total_mismatch,
    bool_or(stated > 0 AND abs(votepct - 100 * votecount / nullif(stated, 0)) > 0.011) IS TRUE AS pct_mismatch,
    coalesce(race_precincts = 0 OR race_reporting > race_precincts, true) AS bad_precincts
FROM (SELECT *, first(votes_office) OVER (PARTITION BY race, fetched_at ORDER BY place) AS stated FROM state_entries)
GROUP BY statepostal, feed, county_id_sos, precinct_id, office_id, district, fetched_at, stated, race_reporting,
    race_precincts
HAVING unreadable_count OR total_mismatch OR pct_mismatch OR bad_precincts
