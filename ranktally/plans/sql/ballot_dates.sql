SELECT response_id, submitted_at, datetime, datetime::DATE AS date_, year(datetime)::INTEGER AS year,
       month(datetime)::INTEGER AS month, day(datetime)::INTEGER AS day
FROM dated
