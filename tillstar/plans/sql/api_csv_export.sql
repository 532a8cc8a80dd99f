WITH exports (endpoint, keys, header) AS (
    VALUES ('characters',
            ['fullName', 'nickname', 'hogwartsHouse', 'interpretedBy', 'children', 'image', 'birthdate', 'index'],
            'full_name,nickname,hogwarts_house,interpreted_by,children,image,birthdate,index'),
           ('houses', ['house', 'emoji', 'founder', 'colors', 'animal', 'index'],
            'house,emoji,founder,colors,animal,index'),
           ('spells', ['spell', 'use', 'index'], 'spell,use,index'),
           ('books', ['title', 'releaseDate', 'description', 'pages', 'cover', 'number', 'index'],
            'title,release_date,description,pages,cover_image,book_number,index')
)
SELECT e.endpoint,
       (SELECT count(*) FROM api_responses WHERE endpoint = e.endpoint) AS responses,
       (SELECT count(*) FROM api_responses
        WHERE endpoint = e.endpoint
          AND (http_status < 400 AND if(json_valid(body), json_type(body), '') = 'ARRAY')
              IS NOT TRUE) AS failed_responses,
       count(record) AS records,
       coalesce(sum(len(keys) - len(list_intersect(keys, json_keys(record)))) FILTER (record IS NOT NULL), 0)::BIGINT
           AS defaulted_cells,
       if(count(record) > 0, any_value(e.header), NULL) AS header
FROM exports e LEFT JOIN reply_records r ON r.endpoint = e.endpoint
GROUP BY e.endpoint
