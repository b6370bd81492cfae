SELECT album, family, genre, origin,
       rank() OVER w AS rank_min,
       (rank() OVER w + count(*) OVER (PARTITION BY total_score) - 1) AS rank_max,
       (2 * rank() OVER w + count(*) OVER (PARTITION BY total_score) - 1) / 2e0 AS rank_average,
       row_number() OVER (ORDER BY total_score DESC, album COLLATE "C", family COLLATE "C", genre COLLATE "C", origin COLLATE "C") AS rank_first
FROM album_stats_final WINDOW w AS (ORDER BY total_score DESC)
