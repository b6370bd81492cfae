SELECT genre, total_score, nb_votes, vote_weight FROM genre_stats ORDER BY total_score DESC
