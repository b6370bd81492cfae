SELECT album, family, genre, origin, stat, value FROM (
    SELECT album, family, genre, origin,
           rank::DOUBLE AS rank, family_rank::DOUBLE AS family_rank, genre_rank::DOUBLE AS genre_rank,
           country_rank::DOUBLE AS country_rank, total_score, nb_votes::DOUBLE AS nb_votes, avg_score,
           highest_score, lowest_score, avg_position, best_position::DOUBLE AS best_position,
           worst_position::DOUBLE AS worst_position, family_weight, rarity
    FROM album_stats_final)
UNPIVOT INCLUDE NULLS (value FOR stat IN (rank, family_rank, genre_rank, country_rank, total_score, nb_votes,
    avg_score, highest_score, lowest_score, avg_position, best_position, worst_position, family_weight, rarity))
