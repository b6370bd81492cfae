SELECT response_id, md5(
    concat_ws('', CASE WHEN username IS NULL THEN 'N' ELSE 'S' || length(username) || ':' || username END,
    CASE WHEN pick_1 IS NULL THEN 'N' ELSE 'S' || length(pick_1) || ':' || pick_1 END,
    CASE WHEN pick_2 IS NULL THEN 'N' ELSE 'S' || length(pick_2) || ':' || pick_2 END,
    CASE WHEN pick_3 IS NULL THEN 'N' ELSE 'S' || length(pick_3) || ':' || pick_3 END,
    CASE WHEN pick_4 IS NULL THEN 'N' ELSE 'S' || length(pick_4) || ':' || pick_4 END,
    CASE WHEN pick_5 IS NULL THEN 'N' ELSE 'S' || length(pick_5) || ':' || pick_5 END,
    CASE WHEN pick_6 IS NULL THEN 'N' ELSE 'S' || length(pick_6) || ':' || pick_6 END,
    CASE WHEN pick_7 IS NULL THEN 'N' ELSE 'S' || length(pick_7) || ':' || pick_7 END,
    CASE WHEN pick_8 IS NULL THEN 'N' ELSE 'S' || length(pick_8) || ':' || pick_8 END,
    CASE WHEN pick_9 IS NULL THEN 'N' ELSE 'S' || length(pick_9) || ':' || pick_9 END,
    CASE WHEN pick_10 IS NULL THEN 'N' ELSE 'S' || length(pick_10) || ':' || pick_10 END,
    CASE WHEN pick_11 IS NULL THEN 'N' ELSE 'S' || length(pick_11) || ':' || pick_11 END,
    CASE WHEN pick_12 IS NULL THEN 'N' ELSE 'S' || length(pick_12) || ':' || pick_12 END,
    CASE WHEN pick_13 IS NULL THEN 'N' ELSE 'S' || length(pick_13) || ':' || pick_13 END,
    CASE WHEN pick_14 IS NULL THEN 'N' ELSE 'S' || length(pick_14) || ':' || pick_14 END,
    CASE WHEN pick_15 IS NULL THEN 'N' ELSE 'S' || length(pick_15) || ':' || pick_15 END)) AS fingerprint
FROM cur
