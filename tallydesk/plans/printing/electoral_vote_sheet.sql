WITH entries AS (
    SELECT * FROM wire_current WHERE officename = 'President' AND unit_level = 'state'
), sides AS (
    SELECT * FROM entries QUALIFY record_no = max(record_no) OVER (PARTITION BY statepostal, last_name)
), states AS (
    SELECT s.*, v.state_name, d, g
    FROM (SELECT DISTINCT statepostal, precinctsreportingpct AS fraction FROM entries) s
    LEFT JOIN state_votes v ON v.abbreviation = s.statepostal
    LEFT JOIN sides d ON d.statepostal = s.statepostal AND d.last_name = 'Tervane'
    LEFT JOIN sides g ON g.statepostal = s.statepostal AND g.last_name = 'Okravel'
)
SELECT row_number() OVER (ORDER BY state_name, statepostal, fraction) AS row_no, statepostal, state_name,
    round_even(100 * fraction, 0)::BIGINT || '%' AS precinct_pct,
    if(d.electwon = 0, '-', d.electwon::VARCHAR) AS dem_electoral,
    if(g.electwon = 0, '-', g.electwon::VARCHAR) AS gop_electoral,
    format('{:,}', d.votecount) AS dem_votes, round_even(100 * d.votepct, 0)::BIGINT || '%' AS dem_pct,
    format('{:,}', g.votecount) AS gop_votes, round_even(100 * g.votepct, 0)::BIGINT || '%' AS gop_pct
FROM states
UNION ALL
SELECT count(*) + 1, NULL, 'Total', NULL, coalesce(sum(d.electwon), 0)::VARCHAR, coalesce(sum(g.electwon), 0)::VARCHAR,
    format('{:,}', coalesce(sum(d.votecount), 0)::BIGINT), NULL,
    format('{:,}', coalesce(sum(g.votecount), 0)::BIGINT), NULL
FROM states
