SELECT id, r ->> '$.email' AS email, r ->> '$.username' AS username,
       {'firstname': r ->> '$.name.firstname', 'lastname': r ->> '$.name.lastname'} AS name,
       r ->> '$.phone' AS phone,
       {'city': r ->> '$.address.city', 'street': r ->> '$.address.street',
        'number': round(try_cast(
          regexp_extract(r ->> '$.address.number', '^-?\d+(\.\d+)?$') AS DECIMAL(38, 18)))::BIGINT,
        'zipcode': r ->> '$.address.zipcode',
        'geolocation': {'lat': r ->> '$.address.geolocation.lat',
                        'long': r ->> '$.address.geolocation.long'}} AS address,
       source_file, loaded_at
FROM {{file_records}}
WHERE entity = 'users'
