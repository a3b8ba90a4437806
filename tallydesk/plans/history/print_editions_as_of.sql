WITH downloads AS (
    SELECT * FROM (
        SELECT statepostal, fetched_at, max(landed_at) AS on_hand_at FROM state_lines WHERE feed = 'precinct'
        GROUP BY ALL
    ) JOIN (
        SELECT statepostal, fetched_at, sum(if(office_id = '0101' AND party = 'DFL', votes, 0))::BIGINT AS dem_votes,
            sum(if(office_id = '0101' AND party = 'R', votes, 0))::BIGINT AS gop_votes
        FROM state_entries WHERE feed = 'precinct' GROUP BY ALL
    ) USING (statepostal, fetched_at)
)
SELECT edition_at, s.statepostal, fetched_at, dem_votes, gop_votes
FROM generate_series(TIMESTAMP '2020-11-04 02:00', TIMESTAMP '2020-11-04 15:00', INTERVAL 15 MINUTE) AS e(edition_at)
CROSS JOIN (SELECT DISTINCT statepostal FROM downloads) s
LEFT JOIN downloads d ON d.statepostal = s.statepostal AND on_hand_at <= edition_at
QUALIFY row_number() OVER (PARTITION BY edition_at, s.statepostal ORDER BY fetched_at DESC) = 1
