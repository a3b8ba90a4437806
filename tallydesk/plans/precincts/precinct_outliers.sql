WITH fitted AS (
    SELECT statepostal, county_id_sos, precinct_id, president_share, senate_share,
        regr_intercept(president_share, senate_share) OVER in_state
            + regr_slope(president_share, senate_share) OVER in_state * senate_share AS expected_share
    FROM precinct_tickets WHERE president_votes >= 20 AND senate_votes >= 20
    WINDOW in_state AS (PARTITION BY statepostal)
    QUALIFY count(*) OVER in_state >= 5 AND count(DISTINCT senate_share) OVER in_state > 1
)
SELECT *, abs(president_share - expected_share) > greatest(
    0.05, 3 * sqrt(avg((president_share - expected_share) ** 2) OVER (PARTITION BY statepostal))
) AS is_outlier
FROM fitted
