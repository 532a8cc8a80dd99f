SELECT response_id, record_no,
       if(json_exists(record, 'house'), record ->> 'house', 'Unknown') AS house,
       if(json_exists(record, 'emoji'), record ->> 'emoji', 'Unknown') AS emoji,
       if(json_exists(record, 'founder'), record ->> 'founder', 'Unknown') AS founder,
       CASE json_type(record, 'colors')
           WHEN 'ARRAY' THEN coalesce(array_to_string(record ->> '$.colors[*]', ', '), '')
           WHEN 'NULL' THEN NULL ELSE 'Unknown' END AS colors,
       if(json_exists(record, 'animal'), record ->> 'animal', 'Unknown') AS animal,
       if(json_exists(record, 'index'), record ->> 'index', 'Unknown') AS "index"
FROM reply_records WHERE endpoint = 'houses'
