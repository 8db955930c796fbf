SELECT area, ts_utc, sum(weight * temp_c) / nullif(sum(weight), 0) AS temp_composite_c, count(*) AS n_stations
FROM station_hours
JOIN weather_stations USING (station)
GROUP BY area, ts_utc
