SELECT family, total_score, nb_votes, vote_weight FROM family_stats ORDER BY total_score DESC
