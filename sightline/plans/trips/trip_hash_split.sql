SELECT trip_id,
       (('0x' || md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'))[:15])::BIGINT % 1000)::INT AS bucket,
       CASE bucket WHEN 1 THEN 'train' WHEN 2 THEN 'eval' ELSE 'unused' END AS split
FROM taxi_trips
