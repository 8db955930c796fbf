-- The files of both landing folders, with their paths split and their text as JSON where it is that.
SELECT *, string_split(file_path, '/') AS parts, try_cast(file_text AS JSON) AS document
FROM (SELECT 'load' AS feed, * FROM load_files UNION ALL SELECT 'weather', * FROM weather_files)
