SELECT d AS "Date", DateKey, day(d)::INT AS "Day", dayname(d) AS DayName, month(d)::INT AS "Month",
       monthname(d) AS MonthName, quarter(d)::INT AS "Quarter", year(d)::INT AS "Year",
       (isodow(d) - 1)::INT AS DayOfWeek, (dayname(d) IN ('Saturday', 'Sunday'))::INT AS IsWeekend,
       ['Winter', 'Spring', 'Summer', 'Fall'][month(d) % 12 // 3 + 1] AS Season,
       (SELECT count(DISTINCT order_id) FROM order_dataset WHERE order_date::DATE = d) AS Orders
FROM date_d AS calendar (d, DateKey)
