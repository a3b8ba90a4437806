WITH districts AS (
    SELECT * FROM precinct_lookup
    QUALIFY line_no = max(line_no) OVER (PARTITION BY statepostal, county_id_sos, precinct_id)
), placed AS (
    SELECT statepostal, party, votes,
        unnest(['cong_dist', 'leg_dist', 'jud_dist', 'mcd_fips', 'school_dist_num']) AS district_kind,
        unnest([cong_dist, leg_dist, jud_dist, mcd_fips, school_dist_num]) AS district_code
    FROM state_current LEFT JOIN districts USING (statepostal, county_id_sos, precinct_id)
    WHERE feed = 'precinct' AND office_id = '0101'
)
SELECT statepostal, district_kind, district_code, sum(if(party = 'DFL', votes, 0))::BIGINT AS dem_votes,
    sum(if(party = 'R', votes, 0))::BIGINT AS gop_votes, sum(votes)::BIGINT AS total_votes,
    (dem_votes - gop_votes) / nullif(total_votes, 0) AS dem_margin
FROM placed GROUP BY statepostal, district_kind, district_code
