SELECT ind, user_name, age, date_joined FROM landed_users
WHERE regexp_matches(line, '[^ \r\n]')
