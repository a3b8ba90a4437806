WITH contests AS (
    SELECT fetched_at, first(e ORDER BY votes DESC, winner DESC, record_no) AS top, sum(votes) AS total,
        sum(if(last_name = 'Tervane', votes, 0)) AS dem, sum(if(last_name = 'Okravel', votes, 0)) AS gop
    FROM wire_general e WHERE officename = 'President' AND unit_level = 'county'
    GROUP BY fetched_at, raceid, reportingunitid
), scaled AS (
    SELECT *, CASE WHEN top.precinctsreporting BETWEEN 1 AND top.precinctstotal
        THEN top.precinctstotal / top.precinctsreporting END AS scale
    FROM contests
)
SELECT fetched_at, top.statepostal AS statepostal, sum(total)::BIGINT AS counted_votes,
    sum(dem - gop)::BIGINT AS dem_lead, coalesce(sum(total * (scale - 1)), 0) AS outstanding_votes,
    sum(dem * coalesce(scale, 1)) AS projected_dem, sum(gop * coalesce(scale, 1)) AS projected_gop,
    count(*) - count(scale) AS n_unprojected
FROM scaled GROUP BY ALL
