SELECT * FROM stage_weather_composite
