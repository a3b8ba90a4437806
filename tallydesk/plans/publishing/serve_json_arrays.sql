WITH published(product, r) AS (
    SELECT 'wire_national_publish', to_json(r) FROM ({{wire_national_publish}}) r
    UNION ALL SELECT 'wire_statewide_publish', to_json(r) FROM ({{wire_statewide_publish}}) r
    UNION ALL SELECT 'wire_county_publish', to_json(r) FROM ({{wire_county_publish}}) r
    UNION ALL SELECT 'wire_incumbents_publish', to_json(r) FROM ({{wire_incumbents_publish}}) r
    UNION ALL SELECT 'wire_uncontested_publish', to_json(r) FROM ({{wire_uncontested_publish}}) r
    UNION ALL SELECT 'local_results_summary_publish', to_json(r) FROM ({{local_results_summary_publish}}) r
    UNION ALL SELECT 'city_results_publish', to_json(r) FROM ({{city_results_publish}}) r
), newest AS (
    SELECT *, if(product = 'wire_national_publish', 'US', r ->> 'statepostal') AS area,
        coalesce(r ->> 'version_at', r ->> 'lastupdated')::TIMESTAMP AS version_at,
        coalesce(r ->> 'record_no', r ->> 'line_no')::BIGINT AS number, (r ->> 'votepct')::DOUBLE AS share
    FROM published
    QUALIFY version_at = max(version_at) OVER (PARTITION BY product, area)
)
SELECT product, area, row_number() OVER (PARTITION BY product, area ORDER BY feed_no, number) AS element_no,
    len([key FOR key IN json_keys(r) IF key NOT IN ('version_at', 'record_no', 'line_no')]) AS n_keys,
    r ->> 'statepostal' AS statepostal, r ->> 'officename' AS officename, r ->> 'seatname' AS seatname,
    r ->> 'unit_level' AS unit_level, coalesce(r ->> 'last_name', r ->> 'full_name') AS candidate,
    r ->> 'party' AS party, (r ->> 'votecount')::BIGINT AS votecount, if(isfinite(share), share, NULL) AS votepct,
    (r ->> 'winner')::BOOLEAN AS winner
FROM newest LEFT JOIN local_feeds f
    ON f.officename = if(product = 'local_results_summary_publish', r ->> 'officename', NULL)
