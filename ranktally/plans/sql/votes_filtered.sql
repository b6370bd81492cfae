SELECT response_id, username, entry, position, score, top_size, album, genre, origin, family
FROM entries_full WHERE (origin <> 'US' OR origin IS NULL) AND position <= 3
