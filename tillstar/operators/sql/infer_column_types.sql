SELECT column_name,
       CASE WHEN count(number) > 0
            THEN if(bool_and(number = trunc(number)) AND count(whole) = count(number), 'bigint', 'double')
            WHEN count(moment) > 0 THEN 'timestamp' ELSE 'string' END AS column_type,
       coalesce(bool_and(number = trunc(number)), true) AS all_whole,
       count(number) AS number_count, count(moment) AS timestamp_count, count(*) - count(cell) AS null_count,
       CASE column_type WHEN 'string' THEN 0 WHEN 'timestamp' THEN count(cell) - count(moment)
                        ELSE count(cell) - count(number) END AS lost_count
FROM export_cells GROUP BY column_name
