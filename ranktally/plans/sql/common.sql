-- Shared definitions of the poll's intermediate tables, written as plain SQL
-- over the raw tables ballots, album_catalogue and genre_families.
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY ingested_at DESC) AS rn
        FROM ballots) WHERE rn = 1
),
cells AS (
    SELECT response_id, username, ingested_at, submitted_at, slot, pick FROM (
        SELECT response_id, username, ingested_at, submitted_at,
               unnest([pick_1, pick_2, pick_3, pick_4, pick_5, pick_6, pick_7, pick_8,
                       pick_9, pick_10, pick_11, pick_12, pick_13, pick_14, pick_15]) AS pick,
               unnest(range(1, 16)) AS slot
        FROM cur WHERE username IS NOT NULL)
    WHERE pick IS NOT NULL
),
numbered AS (
    SELECT response_id, username, ingested_at, submitted_at, lower(trim(pick, ' ')) AS entry,
           row_number() OVER (PARTITION BY response_id ORDER BY slot) AS position,
           count(*) OVER (PARTITION BY response_id) AS top_size
    FROM cells
),
user_entries AS (
    SELECT response_id, username, entry, position::BIGINT AS position,
           CASE WHEN top_size > 1 THEN 5e0 + 25e0 * (top_size - position) / (top_size - 1) ELSE 30e0 END AS score,
           top_size::BIGINT AS top_size, ingested_at, submitted_at
    FROM numbered
),
catalogue_with_family AS (
    SELECT c.row_id, c.entry, c.album, c.genre, c.origin, g.family
    FROM album_catalogue c JOIN genre_families g ON c.genre = g.genre
),
albums_list_dedup AS (
    SELECT entry, row_id, album, genre, origin, family FROM (
        SELECT *, row_number() OVER (PARTITION BY entry ORDER BY row_id, family) AS rn
        FROM catalogue_with_family) WHERE rn = 1
),
entries_full AS (
    SELECT u.response_id, u.username, u.entry, u.position, u.score, u.top_size,
           a.album, a.genre, a.origin, a.family, u.ingested_at, u.submitted_at
    FROM user_entries u LEFT JOIN albums_list_dedup a ON u.entry = a.entry
),
album_rows AS (
    SELECT album, family, genre, origin, round(sum(score), 6) AS total_score, count(*)::BIGINT AS nb_votes,
           max(score) AS highest_score, min(score) AS lowest_score, avg(position) AS avg_position,
           min(position) AS best_position, max(position) AS worst_position
    FROM entries_full
    WHERE album IS NOT NULL AND family IS NOT NULL AND genre IS NOT NULL AND origin IS NOT NULL
    GROUP BY album, family, genre, origin
),
genre_stats AS (
    SELECT genre, sum(total_score) AS total_score, sum(nb_votes)::BIGINT AS nb_votes,
           100e0 * sum(nb_votes) / (SELECT sum(nb_votes) FROM album_rows) AS vote_weight
    FROM album_rows GROUP BY genre
),
family_stats AS (
    SELECT family, sum(total_score) AS total_score, sum(nb_votes)::BIGINT AS nb_votes,
           100e0 * sum(nb_votes) / (SELECT sum(nb_votes) FROM album_rows) AS vote_weight
    FROM album_rows GROUP BY family
),
country_stats AS (
    SELECT origin, sum(total_score) AS total_score, sum(nb_votes)::BIGINT AS nb_votes,
           100e0 * sum(nb_votes) / (SELECT sum(nb_votes) FROM album_rows) AS vote_weight
    FROM album_rows GROUP BY origin
),
album_stats_final AS (
    SELECT r.album, r.family, r.genre, r.origin,
           dense_rank() OVER (ORDER BY r.total_score DESC) AS rank,
           dense_rank() OVER (PARTITION BY r.family ORDER BY r.total_score DESC) AS family_rank,
           dense_rank() OVER (PARTITION BY r.genre ORDER BY r.total_score DESC) AS genre_rank,
           dense_rank() OVER (PARTITION BY r.origin ORDER BY r.total_score DESC) AS country_rank,
           r.total_score, r.nb_votes, r.total_score / r.nb_votes AS avg_score,
           r.highest_score, r.lowest_score, r.avg_position, r.best_position, r.worst_position,
           f.vote_weight AS family_weight, 1e0 / (r.nb_votes * f.vote_weight) AS rarity,
           r.nb_votes * f.nb_votes AS rarity_key
    FROM album_rows r LEFT JOIN family_stats f ON r.family = f.family
),
entries_matched AS (
    SELECT u.response_id, u.username, u.entry, u.position, u.score, u.top_size, a.album,
           s.family, s.genre, s.origin, s.total_score, s.nb_votes, s.rarity, s.rarity_key
    FROM user_entries u JOIN albums_list_dedup a ON u.entry = a.entry
    LEFT JOIN album_stats_final s ON a.album = s.album
),
popularity AS (
    SELECT quantile_cont(total_score, 0.666) AS q FROM entries_matched
),
entries_popular AS (
    SELECT m.*, m.score * (m.total_score - p.q) / 1000e0 AS pop_score
    FROM entries_matched m, popularity p
),
entries_final AS (
    SELECT response_id, username, entry, position, score, top_size, album, family, genre, origin,
           total_score, nb_votes, rarity, pop_score,
           CASE WHEN pop_score <> 0 THEN top_size / pop_score END AS edgyness,
           CASE WHEN sum(total_score) OVER (PARTITION BY username) <> 0
                THEN 100e0 * total_score / sum(total_score) OVER (PARTITION BY username) END AS score_weight,
           rarity_key
    FROM entries_popular
),
user_stats_by_family AS (
    SELECT username, family, coalesce(sum(score), 0) AS total_score, coalesce(sum(score_weight), 0) AS weight,
           count(*)::BIGINT AS nb_votes, min(position) AS highest_place, max(position) AS lowest_place,
           coalesce(sum(pop_score), 0) AS total_popularity, coalesce(avg(edgyness), 0) AS avg_edgyness
    FROM entries_final WHERE family IS NOT NULL GROUP BY username, family
),
dated AS (
    SELECT response_id, submitted_at, ingested_at, username,
           coalesce(try_strptime(submitted_at, '%Y-%m-%d %H:%M:%S'), try_strptime(submitted_at, '%Y-%m-%d'),
                    try_strptime(submitted_at, '%d/%m/%Y %H:%M:%S'), try_strptime(submitted_at, '%d/%m/%Y'),
                    try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S'), try_strptime(submitted_at, '%m/%d/%Y')) AS datetime
    FROM cur
)
