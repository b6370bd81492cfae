SELECT album, family, genre, origin, rank, family_rank, genre_rank, country_rank, total_score, nb_votes,
       avg_score, highest_score, lowest_score, avg_position, best_position, worst_position, family_weight, rarity
FROM album_stats_final ORDER BY rank
