, readings AS (
    SELECT *, unnest([try_strptime(submitted_at, '%Y-%m-%d %H:%M:%S'), try_strptime(submitted_at, '%Y-%m-%d'),
                      try_strptime(submitted_at, '%d/%m/%Y %H:%M:%S'), try_strptime(submitted_at, '%d/%m/%Y'),
                      try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S'), try_strptime(submitted_at, '%m/%d/%Y')]) AS reading
    FROM dated
), near AS (
    SELECT response_id, coalesce(max(reading) FILTER (WHERE reading <= ingested_at), any_value(datetime)) AS datetime
    FROM readings GROUP BY response_id
)
SELECT album, family, genre, origin, recent_votes, earlier_votes, recent_rate, earlier_rate,
       CASE WHEN earlier_rate > 0 THEN recent_rate / earlier_rate END AS momentum
FROM (
    SELECT e.album, e.family, e.genre, e.origin,
           sum(CASE WHEN d.day >= s.last_day - 6 THEN 1 ELSE 0 END)::BIGINT AS recent_votes,
           sum(CASE WHEN d.day < s.last_day - 6 THEN 1 ELSE 0 END)::BIGINT AS earlier_votes,
           sum(CASE WHEN d.day >= s.last_day - 6 THEN 1 ELSE 0 END) / 7e0 AS recent_rate,
           CASE WHEN (s.last_day - 6) - s.first_day > 0
                THEN sum(CASE WHEN d.day < s.last_day - 6 THEN 1 ELSE 0 END) / ((s.last_day - 6) - s.first_day)::DOUBLE END AS earlier_rate
    FROM entries_full e
    JOIN (SELECT response_id, datetime::DATE AS day FROM near WHERE datetime IS NOT NULL) d USING (response_id)
    CROSS JOIN (SELECT min(datetime)::DATE AS first_day, max(datetime)::DATE AS last_day FROM near) s
    WHERE e.album IS NOT NULL AND e.family IS NOT NULL AND e.genre IS NOT NULL AND e.origin IS NOT NULL
    GROUP BY e.album, e.family, e.genre, e.origin, s.first_day, s.last_day)
