WITH nominees AS (
    SELECT * FROM wire_current
    WHERE officename = 'President' AND unit_level = 'national' AND last_name IN ('Tervane', 'Okravel')
    QUALIFY record_no = max(record_no) OVER (PARTITION BY last_name)
), seats AS (
    SELECT *, if(officename LIKE 'U.S.%', 'US', statepostal) AS area FROM wire_current
    WHERE unit_level = 'state' AND officename IN ('U.S. Senate', 'U.S. House', 'State Senate', 'State House')
), chambers AS (
    SELECT officename, area, max(updated_at) AS updated_at FROM seats GROUP BY ALL
), called AS (
    SELECT officename, area, party, count(*) AS n FROM seats
    WHERE winner AND lastupdated IS NOT NULL AND party IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT officename, 'US' AS area, last_name AS caption, electwon AS figure, format('{:,}', votes) AS popular_votes,
        round_even(100 * votepct, 1) AS percent, first(updated_at) OVER (ORDER BY record_no) AS updated_at
    FROM nominees
    UNION ALL
    SELECT officename, area, coalesce(party, 'No winners called yet'), n, NULL, NULL, updated_at
    FROM chambers LEFT JOIN called USING (officename, area) WHERE officename <> 'U.S. Senate'
    UNION ALL
    SELECT officename, 'US', party, held + coalesce(n, 0), NULL, NULL, updated_at
    FROM (VALUES ('U.S. Senate', 'Dem', 33), ('U.S. Senate', 'GOP', 30), ('U.S. Senate', 'Ind', 2))
        AS holdovers(officename, party, held)
    LEFT JOIN called USING (officename, party) LEFT JOIN chambers USING (officename)
)
SELECT officename, area, caption, figure, popular_votes,
    CASE WHEN percent < 1 THEN '0%' WHEN percent >= 100 THEN '100%' ELSE format('{:.1f}%', percent) END AS popular_pct,
    strftime(local, '%b ') || lpad(day(local)::VARCHAR, 2, ' ') || strftime(local, ', %I:%M %p') AS updated
FROM (SELECT *, timezone('America/Chicago', timezone('UTC', updated_at)) AS local FROM figures)
