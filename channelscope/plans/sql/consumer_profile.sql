-- uses: city_consumers
SELECT * EXCLUDE (is_profiled) FROM city_consumers WHERE is_profiled
