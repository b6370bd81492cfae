SELECT origin, total_score, nb_votes, vote_weight FROM country_stats ORDER BY total_score DESC
