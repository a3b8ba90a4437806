WITH entries AS (
    SELECT *, votes > 0 AND count(*) OVER (PARTITION BY race ORDER BY votes DESC) = 1 AS leads
    FROM state_current WHERE feed IN ('us_house', 'state_senate', 'state_house')
), parties AS (
    SELECT statepostal, feed, party, count(DISTINCT race) AS n_races, count(*) FILTER (leads) AS n_led,
        sum(votes)::BIGINT AS votes
    FROM entries GROUP BY ALL
)
SELECT *, votes / nullif(sum(votes) OVER chamber, 0) AS vote_share,
    n_led / nullif(sum(n_led) OVER chamber, 0) AS seat_share
FROM parties WINDOW chamber AS (PARTITION BY statepostal, feed)
