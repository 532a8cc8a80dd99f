SELECT Season, count(*) AS TotalOrders FROM wide_fact WHERE Season IS NOT NULL
GROUP BY Season ORDER BY list_position(['Spring', 'Summer', 'Fall', 'Winter'], Season)
