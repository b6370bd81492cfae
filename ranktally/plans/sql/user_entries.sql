SELECT response_id, username, entry, position, score, top_size FROM user_entries
