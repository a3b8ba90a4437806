SELECT statepostal, fetched_at, feed, coalesce(d.n_lines, 0) AS n_lines, coalesce(d.n_chars, 0) AS n_chars,
    (d.n_chars > 100) IS TRUE AS feed_ok, bool_and(feed_ok) OVER (PARTITION BY statepostal, fetched_at) AS poll_ok
FROM (SELECT DISTINCT statepostal, fetched_at, local_feeds.feed FROM state_downloads, local_feeds)
LEFT JOIN state_downloads d USING (statepostal, fetched_at, feed)
