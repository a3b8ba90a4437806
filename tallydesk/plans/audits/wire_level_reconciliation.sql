WITH comparisons(upper_level, lower_level) AS (VALUES ('state', 'county'), ('national', 'state'))
SELECT fetched_at, upper_level, if(upper_level = 'state', statepostal, 'US') AS area, raceid, candidateid,
    count(*) FILTER (unit_level = lower_level) AS n_lower,
    sum(votes) FILTER (unit_level = lower_level)::BIGINT AS lower_votes,
    sum(votes) FILTER (unit_level = upper_level)::BIGINT AS upper_votes, upper_votes - lower_votes AS vote_gap
FROM wire_general JOIN comparisons ON upper_level = 'state' OR officename = 'President'
GROUP BY fetched_at, upper_level, area, raceid, candidateid HAVING n_lower > 0
