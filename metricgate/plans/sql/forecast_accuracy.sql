, months AS (
    SELECT Region, Department, Revenue,
           CAST(substr(Month, 1, 4) AS INTEGER) * 12 + CAST(substr(Month, 6, 2) AS INTEGER) - 24300 AS x
    FROM fact
),
tested AS (
    SELECT m.Region, m.Department, m.x, m.Revenue,
           regr_intercept(e.Revenue, e.x - m.x) AS forecast
    FROM months m
    JOIN months e ON e.x < m.x AND e.Region IS NOT DISTINCT FROM m.Region
                 AND e.Department IS NOT DISTINCT FROM m.Department
    GROUP BY m.Region, m.Department, m.x, m.Revenue
    HAVING COUNT(*) >= 2
)
SELECT Region, Department, COUNT(*) AS months, AVG(forecast - Revenue) AS mean_error,
       AVG(abs(forecast - Revenue)) AS mean_abs_error,
       SUM(abs(forecast - Revenue)) / NULLIF(SUM(Revenue), 0) AS error_share
FROM tested GROUP BY Region, Department
