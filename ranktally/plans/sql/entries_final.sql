SELECT response_id, username, entry, position, score, top_size, album, family, genre, origin, total_score,
       nb_votes, rarity, pop_score, edgyness, score_weight
FROM entries_final
