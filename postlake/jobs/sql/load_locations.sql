SELECT ind, country, latitude, longitude, timestamp FROM landed_locations
WHERE regexp_matches(line, '[^ \r\n]')
