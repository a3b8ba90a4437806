WITH entries AS (
    SELECT *, coalesce(try_cast(regexp_extract(race_seat, '\(Elect (\d{1,3})\)', 1) AS INT), 1) AS n_seats,
        list(votes) OVER (PARTITION BY race) AS all_votes
    FROM state_current WHERE feed IN ('local', 'school') AND NOT contains(race_seat, 'QUESTION')
)
SELECT statepostal, feed, county_id_sos, precinct_id, office_id, district, cand_order, full_name, votes, n_seats,
    CASE
        WHEN list_max(all_votes) = 0 THEN 'no-votes'
        WHEN len(list_filter(all_votes, lambda v: v >= votes)) <= n_seats THEN 'in'
        WHEN len(list_filter(all_votes, lambda v: v > votes)) >= n_seats THEN 'out'
        ELSE 'tied'
    END AS standing
FROM entries
