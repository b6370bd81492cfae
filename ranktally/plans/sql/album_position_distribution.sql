SELECT album, family, genre, origin, position, count(*)::BIGINT AS votes FROM entries_full
WHERE album IS NOT NULL AND family IS NOT NULL AND genre IS NOT NULL AND origin IS NOT NULL
GROUP BY album, family, genre, origin, position
