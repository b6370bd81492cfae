SELECT entry, row_id, album, genre, origin, family FROM albums_list_dedup
