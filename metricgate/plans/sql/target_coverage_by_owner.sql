, managers AS (
    SELECT DISTINCT lower(regexp_replace(UserEmail, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS manager, Region
    FROM user_region
),
uncovered AS (
    SELECT f.* FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM kpi_targets t WHERE t.Month = f.Month AND t.Region = f.Region
                      AND t.Department = f.Department)
),
owned AS (
    SELECT m.manager, u.Region, u.Revenue
    FROM uncovered u LEFT JOIN (SELECT * FROM managers WHERE manager LIKE 'mgr.%') m ON m.Region = u.Region
)
SELECT manager, COUNT(DISTINCT Region) + MAX(CASE WHEN Region IS NULL THEN 1 ELSE 0 END) AS territories,
       COUNT(*) AS cells, CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS Revenue
FROM owned GROUP BY manager
