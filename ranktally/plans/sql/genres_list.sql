SELECT genre, family FROM genre_families
