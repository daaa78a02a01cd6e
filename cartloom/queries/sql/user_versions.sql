SELECT id AS user_id, email, username, name.firstname AS first_name, name.lastname AS last_name,
       phone, address.city AS city, address.street AS street, address.number AS street_number,
       address.zipcode AS zipcode, address.geolocation.lat AS geo_lat,
       address.geolocation.long AS geo_long, source_file, loaded_at
FROM raw_users
