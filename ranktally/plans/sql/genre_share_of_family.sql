SELECT family, genre, total_score,
       CASE WHEN sum(total_score) OVER (PARTITION BY family) <> 0
            THEN 100e0 * total_score / sum(total_score) OVER (PARTITION BY family) END AS share
FROM (SELECT family, genre, sum(total_score) AS total_score FROM album_stats_final GROUP BY family, genre)
