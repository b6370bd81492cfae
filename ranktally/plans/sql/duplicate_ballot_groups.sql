SELECT username, picks, list_sort(list(response_id)) AS response_ids, count(*)::BIGINT AS copies FROM (
    SELECT response_id, username,
           list_filter([pick_1, pick_2, pick_3, pick_4, pick_5, pick_6, pick_7, pick_8, pick_9, pick_10,
                        pick_11, pick_12, pick_13, pick_14, pick_15], lambda x: x IS NOT NULL) AS picks
    FROM cur WHERE username IS NOT NULL)
GROUP BY username, picks HAVING count(*) >= 2
