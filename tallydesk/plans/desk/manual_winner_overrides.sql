WITH decisions AS (
    SELECT statepostal, raceid, bool_or(kind = 'uncall') AS is_uncalled,
        last(target_name ORDER BY entered_at, override_id) FILTER (kind = 'winner') AS named
    FROM desk_overrides GROUP BY ALL
)
SELECT raceid, reportingunitid, candidateid, statepostal, last_name, votecount, e.winner AS wire_winner,
    e.winner AND is_uncalled IS NOT TRUE AS winner, (last_name = named) IS TRUE AS manual_winner
FROM wire_current e LEFT JOIN decisions USING (statepostal, raceid)
