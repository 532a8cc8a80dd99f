SELECT response_id, record_no,
       if(json_exists(record, 'title'), record ->> 'title', 'Unknown Title') AS title,
       if(json_exists(record, 'releaseDate'), record ->> 'releaseDate', 'Unknown Release Date') AS release_date,
       if(json_exists(record, 'description'), record ->> 'description', 'No description available') AS description,
       if(json_exists(record, 'pages'), record ->> 'pages', 'Unknown') AS pages,
       if(json_exists(record, 'cover'), record ->> 'cover', 'No cover image available') AS cover_image,
       if(json_exists(record, 'number'), record ->> 'number', 'Unknown') AS book_number,
       if(json_exists(record, 'index'), record ->> 'index', 'Unknown') AS "index"
FROM reply_records WHERE endpoint = 'books'
