WITH kept AS (
    SELECT * FROM typed_lines WHERE feed = 'precinct' AND party IN ('DFL', 'R')
), versions AS (
    SELECT statepostal, fetched_at, to_json(list(votecount_text ORDER BY line_no)) AS counts
    FROM kept GROUP BY statepostal, fetched_at
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY statepostal ORDER BY fetched_at)
)
SELECT statepostal, fetched_at AS lastupdated, line_no,
    CASE
        WHEN seatname = 'U.S. Senator' THEN 'U.S. Senate'
        WHEN contains(seatname, 'U.S. Representative') THEN 'U.S. House'
        WHEN contains(seatname, 'State Representative') THEN 'State House'
        WHEN contains(seatname, 'State Senator') THEN 'State Senate'
        WHEN contains(seatname, 'QUESTION') THEN 'Question'
        ELSE 'Local'
    END AS officename,
    seatname, office_id, precinct_id, full_name, party, votecount, votepct, false AS winner, 'precinct' AS unit_level,
    NULL::VARCHAR AS fipscode, county_id_sos
FROM kept JOIN versions USING (statepostal, fetched_at)
