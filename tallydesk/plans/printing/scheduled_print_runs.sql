WITH editions AS (
    SELECT DISTINCT
        time_bucket(INTERVAL 15 MINUTE, fetched_at - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE AS edition_at
    FROM wire_results WHERE election = 'general'
), published(source, area, fetched_at, record_no) AS (
    SELECT 'national', 'US', version_at, record_no FROM ({{wire_national_publish}})
    UNION ALL SELECT 'statewide', statepostal, version_at, record_no FROM ({{wire_statewide_publish}})
    UNION ALL SELECT 'county', statepostal, version_at, record_no FROM ({{wire_county_publish}})
), seen AS (
    SELECT * FROM editions JOIN published ON fetched_at <= edition_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY edition_at, source, area)
), entries AS MATERIALIZED (
    SELECT *, coalesce(votecount, 0) AS votes, winner IS TRUE AS is_called,
        if(isfinite(precinctsreportingpct), precinctsreportingpct, NULL) AS fraction
    FROM seen JOIN wire_records USING (fetched_at, record_no) WHERE election = 'general'
    QUALIFY record_no = max(record_no)
        OVER (PARTITION BY edition_at, source, area, raceid, reportingunitid, candidateid)
), tabled(product, place, is_dem, is_gop) AS (
    SELECT 'electoral_vote_sheet', '', last_name = 'Tervane', last_name = 'Okravel', * FROM entries
    WHERE source = 'national' AND officename = 'President' AND unit_level = 'state'
    UNION ALL
    SELECT 'president_county_sheet', reportingunitname, last_name = 'Tervane', last_name = 'Okravel', * FROM entries
    WHERE source = 'county' AND officename = 'President' AND fipscode IS NOT NULL
    UNION ALL
    SELECT 'senate_county_sheet', reportingunitname, party = 'Dem', party = 'GOP', * FROM entries
    WHERE source = 'county' AND officename = 'U.S. Senate' AND fipscode IS NOT NULL
), sheet_rows AS (
    SELECT DISTINCT edition_at, product, statepostal, place, fraction,
        arg_max(votes, record_no) FILTER (is_dem) OVER of_place AS dem,
        arg_max(votes, record_no) FILTER (is_gop) OVER of_place AS gop
    FROM tabled WHERE place IS NOT NULL
    WINDOW of_place AS (PARTITION BY edition_at, product, statepostal, place)
), led AS (
    SELECT edition_at, source, statepostal, if(source = 'county', reportingunitname, '') AS place,
        list(votes ORDER BY votes DESC) AS counts,
        if(counts[1] <> coalesce(counts[2], 0), arg_max(last_name, votes), NULL) AS leader
    FROM entries
    WHERE officename = 'President' AND last_name IN ('Tervane', 'Okravel')
        AND unit_level = if(source = 'county', 'county', 'state')
    GROUP BY 1, 2, 3, 4
), map_rows(edition_at, product, leader) AS (
    SELECT edition_at, 'electoral_map', leader
    FROM led l LEFT JOIN state_votes ON abbreviation = l.statepostal
    LEFT JOIN map_features ON layer = 'states' AND area_name = state_name
    WHERE source = 'national'
    UNION ALL
    SELECT edition_at, 'state_county_map', leader
    FROM led l LEFT JOIN map_features f
        ON layer = 'counties' AND f.statepostal = l.statepostal AND lower(area_name) = lower(place)
    WHERE source = 'county' AND place IS NOT NULL
), seats(edition_at, officename, area, caption, n_seats) AS (
    SELECT edition_at, officename, area, CASE
        WHEN is_called AND lastupdated IS NOT NULL AND (officename <> 'U.S. Senate' OR party IN ('Dem', 'GOP', 'Ind'))
        THEN party
    END, 1
    FROM entries WHERE unit_level = 'state' AND CASE source
        WHEN 'national' THEN officename IN ('U.S. Senate', 'U.S. House')
        WHEN 'statewide' THEN officename IN ('State Senate', 'State House')
    END
    UNION ALL
    SELECT edition_at, 'U.S. Senate', 'US', unnest(['Dem', 'GOP', 'Ind']), unnest([33, 30, 2]) FROM editions
    UNION ALL
    SELECT edition_at, officename, area, last_name, 0 FROM entries
    WHERE officename = 'President' AND unit_level = 'national' AND last_name IN ('Tervane', 'Okravel')
), amounts(edition_at, product, n_rows, dem, gop) AS (
    SELECT edition_at, product, 1, dem, gop FROM sheet_rows
    UNION ALL
    SELECT edition_at, product, count(DISTINCT statepostal), 0, 0 FROM sheet_rows
    WHERE product <> 'electoral_vote_sheet' GROUP BY 1, 2
    UNION ALL
    SELECT edition_at, product, 1, (leader = 'Tervane')::INT, (leader = 'Okravel')::INT FROM map_rows
    UNION ALL
    SELECT edition_at, 'topline_report', greatest(count(DISTINCT caption), 1),
        sum(n_seats) FILTER (caption = 'Dem'), sum(n_seats) FILTER (caption = 'GOP')
    FROM seats GROUP BY edition_at, officename, area
    UNION ALL
    SELECT edition_at, product, (product = 'electoral_vote_sheet')::INT, 0, 0
    FROM editions, unnest([
        'electoral_vote_sheet', 'electoral_map', 'state_county_map', 'president_county_sheet', 'senate_county_sheet'
    ]) AS products(product)
)
SELECT edition_at, product, sum(n_rows)::BIGINT AS n_rows,
    coalesce(sum(dem), 0)::BIGINT AS dem_total, coalesce(sum(gop), 0)::BIGINT AS gop_total
FROM amounts GROUP BY edition_at, product
