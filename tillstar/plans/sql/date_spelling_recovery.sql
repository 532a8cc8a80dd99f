WITH spellings (place, spelling, shape) AS (
    VALUES (1, 'yyyy-MM-dd HH:mm:ss', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
           (2, 'yyyy-MM-ddTHH:mm:ss', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
           (3, 'yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
           (4, 'MMM d, yyyy', '[A-Za-z]{3} \d\d?, \d{4}'),
           (5, 'yyyy-MM-dd HH:mm', '\d{4}-\d\d-\d\d \d\d:\d\d'),
           (6, 'MM/dd/yyyy', '\d\d/\d\d/\d{4}'),
           (7, 'dd/MM/yyyy', '\d\d/\d\d/\d{4}')
),
readings AS (
    SELECT row_id, column_name, place, spelling,
           CASE WHEN NOT regexp_full_match(trim(cell, ' '), shape) THEN NULL
                WHEN spelling = 'dd/MM/yyyy' THEN try_strptime(trim(cell, ' '), '%d/%m/%Y')
                ELSE try_strptime(trim(cell, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%b %d, %Y',
                                                    '%Y-%m-%d %H:%M', '%m/%d/%Y']) END AS reading
    FROM export_cells, spellings
    WHERE cell IS NOT NULL
      AND column_name IN ('order_date', 'delivered_date', 'estimated_time_delivery', 'pickup_limit_date')
),
chosen AS (
    SELECT column_name, coalesce(min_by(spelling, place) FILTER (reading IS NOT NULL), 'unreadable') AS spelling,
           min_by(reading, place) FILTER (reading IS NOT NULL) AS parsed, count(DISTINCT reading) > 1 AS ambiguous
    FROM readings GROUP BY row_id, column_name
)
SELECT column_name, spelling, count(*) AS cells, count(*) FILTER (ambiguous) AS ambiguous_cells,
       min(parsed) AS earliest, max(parsed) AS latest
FROM chosen GROUP BY ALL
