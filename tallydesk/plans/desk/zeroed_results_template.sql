SELECT raceid, reportingunitid, candidateid, officename, seatname, statepostal, unit_level, first_name, last_name,
    party, 0::BIGINT AS votecount, 0::DOUBLE AS votepct, 0::BIGINT AS electvotes, false AS winner,
    0::BIGINT AS precinctsreporting, precinctstotal, 0::DOUBLE AS precinctsreportingpct,
    '2020-10-30 12:00:00' AS lastupdated
FROM wire_current
