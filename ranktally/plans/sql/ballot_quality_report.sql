SELECT
    (SELECT count(*) FROM ballots)::BIGINT AS rows,
    ((SELECT count(*) FROM ballots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ballots)))::BIGINT AS redelivered,
    (SELECT count(DISTINCT response_id) FROM ballots)::BIGINT AS responses,
    (SELECT count(*) FROM (SELECT response_id FROM ballots GROUP BY response_id HAVING count(DISTINCT ingested_at) >= 2))::BIGINT AS edited,
    count(*) FILTER (WHERE username IS NULL)::BIGINT AS null_username,
    count(*) FILTER (WHERE username IS NOT NULL AND trim(username, ' ') = '')::BIGINT AS blank_username,
    count(*) FILTER (WHERE len(p) = 0)::BIGINT AS no_picks,
    count(*) FILTER (WHERE gapped)::BIGINT AS gapped,
    count(*) FILTER (WHERE len(list_distinct(s)) < len(s))::BIGINT AS repeated_pick,
    count(*) FILTER (WHERE ingested_at > datetime + INTERVAL 24 HOUR)::BIGINT AS late
FROM (
    SELECT c.username, c.ingested_at, d.datetime,
           list_filter(a, lambda x: x IS NOT NULL) AS p,
           list_transform(list_filter(a, lambda x: x IS NOT NULL), lambda x: lower(trim(x, ' '))) AS s,
           list_position(list_transform(a, lambda x: x IS NULL), true) <
               len(a) - list_position(list_reverse(list_transform(a, lambda x: x IS NOT NULL)), true) + 1 AS gapped
    FROM (SELECT *, [pick_1, pick_2, pick_3, pick_4, pick_5, pick_6, pick_7, pick_8, pick_9, pick_10,
                     pick_11, pick_12, pick_13, pick_14, pick_15] AS a FROM cur) c
    JOIN dated d USING (response_id))
