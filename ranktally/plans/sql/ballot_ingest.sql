SELECT * FROM cur WHERE username IS NOT NULL
  AND coalesce(pick_1, pick_2, pick_3, pick_4, pick_5, pick_6, pick_7, pick_8, pick_9, pick_10,
               pick_11, pick_12, pick_13, pick_14, pick_15) IS NOT NULL
