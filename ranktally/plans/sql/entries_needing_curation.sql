SELECT entry, count(*)::BIGINT AS votes, count(DISTINCT username)::BIGINT AS voters, min(ingested_at) AS first_ingested
FROM user_entries WHERE entry NOT IN (SELECT entry FROM album_catalogue WHERE entry IS NOT NULL)
GROUP BY entry ORDER BY votes DESC
