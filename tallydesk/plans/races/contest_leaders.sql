WITH contests AS (
    SELECT raceid, reportingunitid, list(e ORDER BY votes DESC, winner DESC, record_no) AS ranked,
        bool_and(votes = 0) AS all_zero, list(last_name) FILTER (winner) AS called
    FROM wire_current e WHERE last_name <> '' GROUP BY ALL
), gaps AS (
    SELECT *, ranked[1].votes - coalesce(ranked[2].votes, 0) AS vote_gap,
        coalesce(ranked[1].votepct, 0) - coalesce(ranked[2].votepct, 0) AS winner_margin,
        CASE WHEN all_zero THEN 'no-votes' WHEN vote_gap = 0 THEN 'even' END AS undecided
    FROM contests
)
SELECT raceid, reportingunitid, coalesce(undecided, ranked[1].last_name) AS leader, ranked[2].last_name AS runner_up,
    if(ranked[1].winner, ranked[1].last_name || '_winner', coalesce(undecided, leader || '_leader'))
        AS winner_or_leading,
    if(len(called) = 1, called[1], 'no-winner') AS winner_only, vote_gap, winner_margin,
    CASE WHEN all_zero THEN 'no-votes' WHEN winner_margin <= 0 THEN 'even' WHEN winner_margin < 0.1 THEN 'narrow'
        WHEN winner_margin < 0.25 THEN 'mid' ELSE 'wide' END AS band
FROM gaps
