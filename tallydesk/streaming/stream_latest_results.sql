SELECT election, raceid, reportingunitid, candidateid, updated_at, fetched_at, votecount, votepct, winner,
    precinctsreporting
FROM wire_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY election, raceid, reportingunitid, candidateid
    ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, record_no DESC
)
