SELECT album, entry, count(*)::BIGINT AS votes, count(DISTINCT username)::BIGINT AS voters
FROM entries_full WHERE album IS NOT NULL GROUP BY album, entry
