SELECT response_id, record_no,
       if(json_exists(record, 'spell'), record ->> 'spell', 'Unknown') AS spell,
       if(json_exists(record, 'use'), record ->> 'use', 'Unknown') AS "use",
       if(json_exists(record, 'index'), record ->> 'index', 'Unknown') AS "index"
FROM reply_records WHERE endpoint = 'spells'
