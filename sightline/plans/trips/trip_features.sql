SELECT trip_id, fare_amount + tolls_amount AS total_fare,
       ['Sun', 'Mon', 'Tues', 'Wed', 'Thurs', 'Fri', 'Sat'][dayofweek(pickup_datetime) + 1] AS dayofweek,
       hour(pickup_datetime)::INT AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat, passenger_count AS passengers
FROM taxi_trips
WHERE trip_distance > 0 AND fare_amount > 0
