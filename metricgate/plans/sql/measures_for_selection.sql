, s AS (
    SELECT * FROM staged_m WHERE Month IN ('2026-04', '2026-05', '2026-06') AND DataSource = 'POS'
),
t AS (
    SELECT * FROM kpi_targets WHERE Month IN ('2026-04', '2026-05', '2026-06')
),
both_sides AS (
    SELECT Region, Department, Revenue, Profit, Orders, NULL AS RevenueTarget FROM s
    UNION ALL
    SELECT Region, Department, NULL, NULL, NULL, RevenueTarget FROM t
),
levels AS (
    SELECT 'unit' AS level, * FROM both_sides
    UNION ALL
    SELECT 'territory', * REPLACE (NULL AS Department) FROM both_sides
    UNION ALL
    SELECT 'total', * REPLACE (NULL AS Region, NULL AS Department) FROM both_sides
),
sums AS (
    SELECT level, Region, Department, CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS Revenue,
           CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS Profit, CAST(SUM(Orders) AS BIGINT) AS Orders,
           CAST(SUM(CAST(RevenueTarget AS DECIMAL(38, 2))) AS DOUBLE) AS Target
    FROM levels GROUP BY level, Region, Department
)
SELECT *, Profit / NULLIF(Revenue, 0) AS ProfitMargin, Revenue / NULLIF(Orders, 0) AS RevenuePerOrder,
       Revenue / NULLIF(Target, 0) AS RevenueAttainment
FROM sums
