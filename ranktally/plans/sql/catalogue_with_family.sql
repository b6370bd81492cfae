SELECT row_id, entry, album, genre, origin, family FROM catalogue_with_family
