WITH entries AS (SELECT * FROM wire_entries WHERE is_newest AND unit_level = 'state')
SELECT election, raceid, reportingunitid, e.candidateid, e.statepostal, e.officename, e.seatname, e.last_name, e.party,
    rival.last_name AS rival_name, rival.votes - e.votes AS deficit,
    if(rival.winner, 'defeated', 'trailing') AS standing
FROM entries e JOIN entries rival USING (election, raceid, reportingunitid)
WHERE e.incumbent AND NOT e.winner AND rival.candidateid <> e.candidateid
QUALIFY (rival.winner OR deficit > 0) AND 1 = row_number() OVER (
    PARTITION BY election, raceid, reportingunitid, e.candidateid
    ORDER BY rival.winner DESC, rival.votes DESC, rival.record_no
)
