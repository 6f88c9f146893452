SELECT date_trunc('month', pickup_datetime)::DATE AS month, count(*) AS trips
FROM taxi_trips
GROUP BY ALL
