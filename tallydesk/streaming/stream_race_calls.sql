SELECT election, raceid, reportingunitid, candidateid, fetched_at AS called_at, statepostal, officename, seatname,
    last_name, party
FROM wire_records WHERE winner AND unit_level IN ('state', 'national')
QUALIFY 1 = row_number() OVER (PARTITION BY election, raceid, reportingunitid, candidateid
    ORDER BY fetched_at, record_no)
