WITH contests AS (
    SELECT raceid, reportingunitid, list(e ORDER BY votes DESC, winner DESC, record_no) AS ranked,
        ranked[1].votes - ranked[2].votes AS vote_gap, sum(votes)::BIGINT AS total_votes, bool_or(winner) AS is_called
    FROM wire_current e WHERE unit_level = 'state'
    GROUP BY raceid, reportingunitid HAVING count(*) > 1 AND total_votes > 0
)
SELECT ranked[1].statepostal AS statepostal, ranked[1].officename AS officename,
    row_number() OVER (
        PARTITION BY statepostal, officename ORDER BY vote_gap / total_votes, raceid, reportingunitid
    ) AS place_no,
    raceid, reportingunitid, ranked[1].seatname AS seatname, ranked[1].last_name AS leader_name,
    ranked[2].last_name AS runner_up_name, vote_gap, total_votes, vote_gap / total_votes AS margin, is_called
FROM contests QUALIFY place_no <= 10
