SELECT family, family_rank, album, genre, origin, total_score, nb_votes FROM album_stats_final WHERE family_rank <= 10
