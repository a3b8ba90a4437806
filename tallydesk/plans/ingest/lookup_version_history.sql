WITH widths(kind, width) AS (
    VALUES ('city', 4), ('school', 4), ('question', 7), ('precinct', 10)
), pages AS (
    SELECT *, array_to_string(
        list_transform(regexp_extract_all(hex(payload), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS content
    FROM night_files JOIN widths USING (kind)
    QUALIFY file_id = max(file_id) OVER (PARTITION BY kind, statepostal, file_name, fetched_at)
), fetches AS (
    SELECT kind, statepostal, fetched_at, sum(coalesce(octet_length(payload), 0)) > 100 AS is_version
    FROM pages GROUP BY ALL
), versions AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY kind, statepostal ORDER BY fetched_at) AS valid_to
    FROM fetches WHERE is_version
), counted AS (
    SELECT *, (
        SELECT count(*) FROM fetches f
        WHERE NOT f.is_version AND f.kind = v.kind AND f.statepostal = v.statepostal
            AND f.fetched_at > v.fetched_at AND f.fetched_at < coalesce(v.valid_to, 'infinity')
    ) AS n_failed
    FROM versions v
)
SELECT kind, statepostal, fetched_at AS valid_from, valid_to,
    row_number() OVER (PARTITION BY kind, statepostal, fetched_at ORDER BY file_name, number) AS line_no,
    list_transform(string_split(line, ';'), lambda field: nullif(field, '')) AS field_values, n_failed
FROM pages JOIN counted USING (kind, statepostal, fetched_at),
    unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS lines(line, number)
WHERE len(string_split(line, ';')) = width
