SELECT category, count(*) AS pairs,
       CASE WHEN min(delay) < max(delay) AND min(score) < max(score)
            THEN if(abs(corr(delay, score)) < 1e-9, 0, corr(delay, score)) END AS correlation
FROM (SELECT coalesce(ProductCategory, '') AS category, DeliveryDelayDays AS delay, FeedbackScore AS score
      FROM wide_fact)
WHERE delay IS NOT NULL AND score BETWEEN 1 AND 5
GROUP BY ROLLUP (category)
