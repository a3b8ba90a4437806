SELECT statepostal, feed, count(DISTINCT fetched_at) AS n_downloads, max(n_polls) - n_downloads AS n_missed,
    max(fetched_at) AS newest_at, max(epoch_us(next_at) - epoch_us(fetched_at)) / 1e6 AS longest_gap_s,
    max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS max_delay_s, count(*) AS n_lines,
    count(*) FILTER (landed_at > next_at) AS n_late
FROM state_lines
JOIN state_downloads USING (statepostal, feed, fetched_at)
JOIN (SELECT statepostal, count(DISTINCT fetched_at) AS n_polls FROM state_downloads GROUP BY ALL) USING (statepostal)
GROUP BY statepostal, feed
