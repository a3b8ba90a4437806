WITH entries AS (
    SELECT *, reportingunitname AS county FROM wire_current
    WHERE officename = 'President' AND fipscode IS NOT NULL AND reportingunitname IS NOT NULL
), sides AS (
    SELECT * FROM entries QUALIFY record_no = max(record_no) OVER (PARTITION BY statepostal, county, last_name)
), counties AS (
    SELECT c.*, d, g
    FROM (SELECT DISTINCT statepostal, county, precinctsreportingpct AS fraction FROM entries) c
    LEFT JOIN sides d ON d.statepostal = c.statepostal AND d.county = c.county AND d.last_name = 'Tervane'
    LEFT JOIN sides g ON g.statepostal = c.statepostal AND g.county = c.county AND g.last_name = 'Okravel'
)
SELECT statepostal, row_number() OVER (PARTITION BY statepostal ORDER BY county, fraction) AS row_no, county,
    round_even(100 * fraction, 0)::BIGINT || '%' AS precinct_pct,
    format('{:,}', d.votecount) AS dem_votes, round_even(100 * d.votepct, 0)::BIGINT || '%' AS dem_pct,
    format('{:,}', g.votecount) AS gop_votes, round_even(100 * g.votepct, 0)::BIGINT || '%' AS gop_pct
FROM counties
UNION ALL
SELECT statepostal, count(*) + 1, 'Total', NULL, format('{:,}', coalesce(sum(d.votecount), 0)::BIGINT), NULL,
    format('{:,}', coalesce(sum(g.votecount), 0)::BIGINT), NULL
FROM counties GROUP BY statepostal
