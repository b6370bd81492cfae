SELECT top_size, count(*)::BIGINT AS ballots, 100e0 * count(*) / sum(count(*)) OVER () AS share
FROM user_entries WHERE position = 1 GROUP BY top_size
