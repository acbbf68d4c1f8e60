-- Shared definitions for the DuckDB expected-result queries: staged rows, the
-- monthly fact and the quality checks, written independently of the Spark code.
staged AS (
    SELECT DISTINCT
        OrderDate,
        regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
        regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
        Revenue, Profit, Orders, DataSource
    FROM sales_ops
    WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0
),
staged_m AS (
    SELECT *, strftime(OrderDate, '%Y-%m') AS Month FROM staged
),
fact_sums AS (
    SELECT Month, Region, Department,
           CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
           CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
           CAST(SUM(Orders) AS BIGINT) AS Orders
    FROM staged_m
    GROUP BY Month, Region, Department
),
target_max AS (
    SELECT Month, Region, Department, MAX(RevenueTarget) AS RevenueTarget
    FROM kpi_targets
    GROUP BY Month, Region, Department
),
fact AS (
    SELECT s.Month, s.Region, s.Department,
           CAST(round(CAST(printf('%.25f', rev) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS Revenue,
           CAST(round(CAST(printf('%.25f', prof) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS Profit,
           s.Orders,
           CAST(round(CAST(printf('%.25f', prof / NULLIF(rev, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS ProfitMargin,
           CAST(round(CAST(printf('%.25f', rev / NULLIF(s.Orders, 0)) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS RevenuePerOrder,
           t.RevenueTarget,
           CAST(round(CAST(printf('%.25f', rev / NULLIF(t.RevenueTarget, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS RevenueAttainment
    FROM fact_sums s
    LEFT JOIN target_max t
      ON s.Month = t.Month AND s.Region = t.Region AND s.Department = t.Department
),
checks AS (
    SELECT 1 AS ordinal, 'raw: missing OrderDate' AS "check", 'WARNING' AS severity,
           (SELECT COUNT(*) FROM sales_ops WHERE OrderDate IS NULL) AS failed_rows
    UNION ALL
    SELECT 2, 'raw: negative Revenue', 'WARNING',
           (SELECT COUNT(*) FROM sales_ops WHERE Revenue < 0)
    UNION ALL
    SELECT 3, 'raw: duplicate rows', 'WARNING',
           (SELECT COUNT(*) FROM sales_ops) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_ops))
    UNION ALL
    SELECT 4, 'staging: null keys', 'BLOCKING',
           (SELECT COUNT(*) FROM staged WHERE OrderDate IS NULL OR Region IS NULL OR Department IS NULL)
    UNION ALL
    SELECT 5, 'staging: negative Revenue', 'BLOCKING',
           (SELECT COUNT(*) FROM staged WHERE Revenue < 0)
    UNION ALL
    SELECT 6, 'staging: duplicate grain (Date+Region+Department)', 'BLOCKING',
           (SELECT COUNT(*) FROM (SELECT OrderDate, Region, Department FROM staged
                                  GROUP BY OrderDate, Region, Department HAVING COUNT(*) > 1))
    UNION ALL
    SELECT 7, 'staging: profit exceeds revenue', 'BLOCKING',
           (SELECT COUNT(*) FROM staged WHERE Profit > Revenue)
    UNION ALL
    SELECT 8, 'targets: region-month without a target', 'WARNING',
           (SELECT COUNT(*) FROM (SELECT DISTINCT Month, Region, Department FROM staged_m) c
            WHERE NOT EXISTS (SELECT 1 FROM kpi_targets t
                              WHERE t.Month = c.Month AND t.Region = c.Region
                                AND t.Department = c.Department))
),
quality AS (
    SELECT CAST(ordinal AS INTEGER) AS ordinal, "check", severity,
           CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed
    FROM checks
)
