, staged_as_of AS (
    SELECT DISTINCT OrderDate,
           regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
           regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
           Revenue, Profit, Orders, DataSource
    FROM sales_ops
    WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0
      AND LoadedAt < TIMESTAMPTZ '2026-07-06 00:00:00+00'
),
sums_as_of AS (
    SELECT strftime(OrderDate, '%Y-%m') AS Month, Region, Department,
           CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
           CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
           CAST(SUM(Orders) AS BIGINT) AS Orders
    FROM staged_as_of GROUP BY ALL
)
SELECT s.Month, s.Region, s.Department,
       CAST(round(CAST(printf('%.25f', rev) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS Revenue,
       CAST(round(CAST(printf('%.25f', prof) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS Profit,
       s.Orders,
       CAST(round(CAST(printf('%.25f', prof / NULLIF(rev, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS ProfitMargin,
       CAST(round(CAST(printf('%.25f', rev / NULLIF(s.Orders, 0)) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS RevenuePerOrder,
       t.RevenueTarget,
       CAST(round(CAST(printf('%.25f', rev / NULLIF(t.RevenueTarget, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS RevenueAttainment
FROM sums_as_of s
LEFT JOIN target_max t ON s.Month = t.Month AND s.Region = t.Region AND s.Department = t.Department
