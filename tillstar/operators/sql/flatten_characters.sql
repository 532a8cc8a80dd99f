SELECT response_id, record_no,
       if(json_exists(record, 'fullName'), record ->> 'fullName', 'Unknown') AS full_name,
       if(json_exists(record, 'nickname'), record ->> 'nickname', 'Unknown') AS nickname,
       if(json_exists(record, 'hogwartsHouse'), record ->> 'hogwartsHouse', 'Unknown') AS hogwarts_house,
       if(json_exists(record, 'interpretedBy'), record ->> 'interpretedBy', 'Unknown') AS interpreted_by,
       CASE json_type(record, 'children')
           WHEN 'ARRAY' THEN coalesce(array_to_string(record ->> '$.children[*]', ', '), '')
           WHEN 'NULL' THEN NULL ELSE 'Unknown' END AS children,
       if(json_exists(record, 'image'), record ->> 'image', 'No image available') AS image,
       if(json_exists(record, 'birthdate'), record ->> 'birthdate', 'Unknown') AS birthdate,
       if(json_exists(record, 'index'), record ->> 'index', 'Unknown') AS "index"
FROM reply_records WHERE endpoint = 'characters'
