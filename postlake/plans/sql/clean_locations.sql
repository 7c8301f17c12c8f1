SELECT ind, country, latitude, longitude, timestamp FROM cleaned_locations
