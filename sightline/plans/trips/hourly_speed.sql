SELECT hour(pickup_datetime)::INT AS hour, count(*) AS trips,
       round(avg(trip_distance / duration) * 3600, 1) AS speed
FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS duration FROM taxi_trips)
WHERE trip_distance > 0 AND fare_amount / trip_distance BETWEEN 2 AND 10 AND duration >= 1
GROUP BY 1
