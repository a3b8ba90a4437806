SELECT s.statepostal, feed, s.fetched_at AS state_at, line_no, w.fetched_at AS wire_at, record_no, district, s.party,
    s.votecount - w.votecount AS vote_gap
FROM typed_lines s JOIN wire_records w ON w.statepostal = s.statepostal AND w.seatname = 'District ' || district
    AND w.officename = CASE feed WHEN 'state_senate' THEN 'State Senate' WHEN 'state_house' THEN 'State House' END
    AND w.party = CASE s.party WHEN 'DFL' THEN 'Dem' WHEN 'R' THEN 'GOP' END
    AND w.fetched_at BETWEEN s.fetched_at - INTERVAL 30 MINUTE AND s.fetched_at + INTERVAL 30 MINUTE
WHERE election = 'general' AND vote_gap IS NOT NULL
