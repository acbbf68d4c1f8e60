SELECT staged_revenue, published_revenue,
       COALESCE(abs(staged_revenue - published_revenue) < 0.05 AND non_finite = 0, FALSE) AS passed
FROM (SELECT round(CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE), 2) AS staged_revenue,
             COUNT(*) FILTER (WHERE isnan(Revenue) OR isinf(Revenue)) AS non_finite
      FROM staged) s
CROSS JOIN
     (SELECT round(CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE), 2) AS published_revenue
      FROM fact) p
