, daily AS (
    SELECT OrderDate, Region, Department,
           CAST(round(CAST(printf('%.25f', CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE)) AS DECIMAL(38, 25)), 2) AS DOUBLE) AS Revenue
    FROM staged GROUP BY OrderDate, Region, Department
),
med AS (
    SELECT Region, Department, median(Revenue) AS median FROM daily
    WHERE Revenue IS NOT NULL GROUP BY Region, Department
),
dev AS (
    SELECT d.OrderDate, d.Region, d.Department, d.Revenue, m.median, abs(d.Revenue - m.median) AS dev
    FROM daily d JOIN med m
      ON d.Region IS NOT DISTINCT FROM m.Region AND d.Department IS NOT DISTINCT FROM m.Department
    WHERE d.Revenue IS NOT NULL
),
mads AS (
    SELECT Region, Department, median(dev) AS mad FROM dev GROUP BY Region, Department
)
SELECT d.OrderDate, d.Region, d.Department, d.Revenue, d.median, a.mad
FROM dev d JOIN mads a
  ON d.Region IS NOT DISTINCT FROM a.Region AND d.Department IS NOT DISTINCT FROM a.Department
WHERE a.mad > 0 AND d.dev > 6 * a.mad
