, long AS (
    UNPIVOT (SELECT rank::DOUBLE AS rank, family_rank::DOUBLE AS family_rank, genre_rank::DOUBLE AS genre_rank, country_rank::DOUBLE AS country_rank,
                    total_score, nb_votes::DOUBLE AS nb_votes, avg_score, highest_score, lowest_score, avg_position,
                    best_position::DOUBLE AS best_position, worst_position::DOUBLE AS worst_position, family_weight, rarity
             FROM album_stats_final)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, sum((2 * i - n - 1) * value) / (max(n) * sum(value)) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) AS i, count(*) OVER (PARTITION BY column_name) AS n FROM long)
GROUP BY column_name
