SELECT ingested_at::DATE AS day, count(*)::BIGINT AS votes, count(album)::BIGINT AS catalogued,
       100e0 * count(album) / count(*) AS share
FROM entries_full GROUP BY 1 ORDER BY 1
