WITH lined_up AS (
    SELECT abbreviation AS statepostal, row_number() OVER in_line AS place_no, dem_lead / total_votes AS dem_margin,
        electvotes, (sum(electvotes) OVER in_line)::BIGINT AS running_ev
    FROM state_votes JOIN presidential_areas ON is_newest AND unit_level = 'state' AND area_id = abbreviation
    WHERE total_votes > 0
    WINDOW in_line AS (ORDER BY dem_lead / total_votes DESC, abbreviation)
)
SELECT *, place_no IS NOT DISTINCT FROM (
    SELECT min(place_no) FROM lined_up WHERE 2 * running_ev > (SELECT sum(electvotes) FROM lined_up)
) AS is_tipping_point
FROM lined_up
