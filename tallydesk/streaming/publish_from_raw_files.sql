WITH lookups AS MATERIALIZED (
    SELECT kind, statepostal, line_no, field_values AS f FROM ({{lookup_version_history}}) WHERE valid_to IS NULL
), state_results AS MATERIALIZED ({{archive_result_files}}
), wire_results AS MATERIALIZED ({{archive_wire_files}}
), city_lookup(statepostal, line_no, county_id_sos, fips_code, location_name) AS (
    SELECT statepostal, line_no, f[1], f[3], f[4] FROM lookups WHERE kind = 'city'
), school_lookup(statepostal, line_no, school_dist_num, location_name, county_id_sos) AS (
    SELECT statepostal, line_no, f[1], f[2], f[3] FROM lookups WHERE kind = 'school'
), precinct_lookup(statepostal, line_no, county_id_sos, precinct_id, precinct_name) AS (
    SELECT statepostal, line_no, f[1], f[2], f[3] FROM lookups WHERE kind = 'precinct'
), published(product, area, version_at, place_name, votecount) AS (
    SELECT 'local_results_joined_publish', statepostal, lastupdated, location_name, votecount
    FROM ({{local_results_joined_publish}})
    UNION ALL
    SELECT 'precinct_president_flat_publish', statepostal, lastupdated, precinct_name, votecount
    FROM ({{precinct_president_flat_publish}})
    UNION ALL
    SELECT 'wire_national_publish', 'US', version_at, NULL, votecount FROM ({{wire_national_publish}})
    UNION ALL
    SELECT 'wire_statewide_publish', statepostal, version_at, NULL, votecount FROM ({{wire_statewide_publish}})
    UNION ALL
    SELECT 'wire_county_publish', statepostal, version_at, NULL, votecount FROM ({{wire_county_publish}})
)
SELECT product, area, version_at, count(*) AS n_rows, count(place_name) AS n_named,
    coalesce(sum(votecount), 0)::BIGINT AS votes,
    version_at = max(version_at) OVER (PARTITION BY product, area) AS is_latest
FROM published GROUP BY product, area, version_at
