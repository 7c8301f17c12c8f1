SELECT ind, user_name, age, date_joined FROM cleaned_users
