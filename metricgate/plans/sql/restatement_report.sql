, arrivals AS (
    SELECT OrderDate, Region, Department, Revenue, MIN(LoadedAt) AS arrival,
           strftime(OrderDate, '%Y-%m') AS Month
    FROM (SELECT OrderDate,
                 regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
                 regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
                 Revenue, Profit, Orders, DataSource, LoadedAt
          FROM sales_ops WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0)
    GROUP BY OrderDate, Region, Department, Revenue, Profit, Orders, DataSource
),
closed AS (
    SELECT Month, Region, Department,
           round(CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE), 2) AS closed_revenue
    FROM arrivals
    WHERE arrival < make_timestamptz(year(CAST(Month || '-01' AS DATE) + INTERVAL 1 MONTH),
                                     month(CAST(Month || '-01' AS DATE) + INTERVAL 1 MONTH),
                                     6, 0, 0, 0, 'UTC')
    GROUP BY Month, Region, Department
)
SELECT f.Month, f.Region, f.Department, COALESCE(c.closed_revenue, 0) AS closed_revenue,
       f.Revenue AS final_revenue,
       CAST(round(CAST(printf('%.25f', f.Revenue - COALESCE(c.closed_revenue, 0)) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS change
FROM fact f
LEFT JOIN closed c
  ON c.Month = f.Month AND c.Region IS NOT DISTINCT FROM f.Region
 AND c.Department IS NOT DISTINCT FROM f.Department
WHERE COALESCE(c.closed_revenue, 0) <> f.Revenue
