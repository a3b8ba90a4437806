WITH lookups AS MATERIALIZED ({{lookup_version_history}}
), lines AS MATERIALIZED (
    SELECT *, if(votecount SIMILAR TO ' *[0-9]{1,9} *', try_cast(votecount AS BIGINT), NULL) AS votes
    FROM ({{archive_result_files}})
), wire_results AS MATERIALIZED ({{archive_wire_files}}
), wire_polls(product, area, fetched_at, is_accepted) AS (
    SELECT 'wire_national_publish', 'US', fetched_at, 'national' = arg_min(unit_level, record_no)
        FILTER (unit_level IN ('state', 'national') AND NOT contains(officename, 'Court'))
    FROM wire_results GROUP BY fetched_at
    UNION ALL
    SELECT 'wire_statewide_publish', statepostal, fetched_at, 'state' = arg_min(unit_level, record_no)
        FILTER (NOT contains(officename, 'U.S. House') AND officename NOT IN ('U.S. Senate', 'President'))
    FROM wire_results WHERE statepostal <> 'US' GROUP BY statepostal, fetched_at
    UNION ALL
    SELECT 'wire_county_publish', statepostal, fetched_at, 'state' = arg_min(unit_level, record_no)
        FILTER (unit_level IN ('state', 'county') AND officename IN ('U.S. Senate', 'President'))
    FROM wire_results WHERE statepostal <> 'US' GROUP BY statepostal, fetched_at
), downloads AS (
    SELECT statepostal, feed, fetched_at, sum(length(concat(
        statepostal, county_id_sos, precinct_id, office_id, seatname, district, cand_order, full_name, suffix,
        incumbent, party, precinctsreporting, precinctstotal, votecount, votepct, votes_office
    )) + 16) - 1 > 100 AS is_full
    FROM lines GROUP BY statepostal, feed, fetched_at
), needs(product, feeds) AS (
    SELECT 'local_results_joined_publish', list(feed) FROM local_feeds
    UNION ALL
    SELECT 'precinct_president_flat_publish', ['precinct']
), state_polls AS (
    SELECT product, statepostal AS area, fetched_at, list_has_all(list(feed) FILTER (is_full), feeds) AS has_feeds,
        row_number() OVER (PARTITION BY product, statepostal ORDER BY fetched_at) % 5 = 1 AS is_due
    FROM downloads, needs GROUP BY product, feeds, statepostal, fetched_at
), places AS (
    SELECT statepostal, fetched_at, if(kind = 'city', 'local', kind) AS feed,
        CASE kind WHEN 'city' THEN field_values[3] WHEN 'school' THEN field_values[1] END AS district,
        field_values[1] AS county_id_sos, field_values[2] AS precinct_id,
        field_values[CASE kind WHEN 'city' THEN 4 WHEN 'school' THEN 2 ELSE 3 END] AS place_name
    FROM lookups JOIN (SELECT DISTINCT statepostal, fetched_at FROM downloads) USING (statepostal)
    WHERE valid_from <= fetched_at AND fetched_at < coalesce(valid_to, 'infinity')
), kept(product, area, fetched_at, position, may_open, watched, place_name, votes) AS (
    SELECT 'local_results_joined_publish', statepostal, fetched_at, [feed_no, line_no], feed = 'high_court',
        [votecount, precinctsreporting], place_name, votes
    FROM lines JOIN local_feeds USING (feed) LEFT JOIN places USING (statepostal, fetched_at, feed, district)
    WHERE full_name IS DISTINCT FROM 'WRITE-IN'
    UNION ALL
    SELECT 'precinct_president_flat_publish', statepostal, fetched_at, [line_no], true, [votecount], place_name, votes
    FROM lines LEFT JOIN places USING (statepostal, fetched_at, feed, county_id_sos, precinct_id)
    WHERE feed = 'precinct' AND office_id = '0101'
), accepted AS (
    SELECT product, area, fetched_at, count(*) AS n_rows, count(place_name) AS n_named, sum(votes) AS votes,
        to_json(list(watched ORDER BY position)) AS content
    FROM kept JOIN state_polls USING (product, area, fetched_at) WHERE is_due AND has_feeds
    GROUP BY product, area, fetched_at HAVING first(may_open ORDER BY position)
), versions(product, area, version_at, n_rows, n_named, n_called, votes) AS (
    SELECT product, area, fetched_at, n_rows, n_named, 0, votes FROM accepted
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product, area ORDER BY fetched_at)
    UNION ALL
    SELECT product, area, version_at, count(*), 0, count(*) FILTER (winner OR manual_winner), sum(votecount)
    FROM ({{desk_calls_publish}}) GROUP BY product, area, version_at
), polls AS (
    SELECT *, true AS is_due FROM wire_polls
    UNION ALL
    SELECT product, area, fetched_at, content IS NOT NULL, is_due
    FROM state_polls LEFT JOIN accepted USING (product, area, fetched_at)
)
SELECT p.product, p.area, fetched_at, CASE
        WHEN NOT is_due THEN 'skipped'
        WHEN fetched_at = version_at THEN 'published'
        WHEN is_accepted THEN 'unchanged'
        ELSE 'rejected'
    END AS outcome, version_at AS serving_version, coalesce(n_rows, 0) AS n_rows, coalesce(n_named, 0) AS n_named,
    coalesce(n_called, 0) AS n_called, coalesce(votes, 0)::BIGINT AS votes
FROM polls p ASOF LEFT JOIN versions v ON p.product = v.product AND p.area = v.area AND fetched_at >= version_at
