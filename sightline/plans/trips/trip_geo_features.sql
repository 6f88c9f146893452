SELECT trip_id, fare_amount + tolls_amount AS total_fare,
       ['Sun', 'Mon', 'Tues', 'Wed', 'Thurs', 'Fri', 'Sat'][dayofweek(pickup_datetime) + 1] AS dayofweek,
       hour(pickup_datetime)::INT AS hourofday,
       sqrt((pickup_longitude - dropoff_longitude) ** 2 + (pickup_latitude - dropoff_latitude) ** 2) AS dist,
       abs(pickup_longitude - dropoff_longitude) AS longitude, abs(pickup_latitude - dropoff_latitude) AS latitude,
       passenger_count AS passengers
FROM taxi_trips
WHERE trip_distance > 0 AND fare_amount BETWEEN 6 AND 200
  -- Both ends lie strictly inside the city's box of longitudes and latitudes.
  AND pickup_longitude > -75 AND pickup_longitude < -73 AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_longitude > -75 AND dropoff_longitude < -73 AND dropoff_latitude > 40 AND dropoff_latitude < 42
