SELECT YearMonth, count(*) AS OrderCount FROM wide_fact WHERE YearMonth IS NOT NULL GROUP BY ALL ORDER BY YearMonth
