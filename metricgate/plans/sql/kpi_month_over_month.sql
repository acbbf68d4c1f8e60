SELECT Month, Region, Department, Revenue, PrevRevenue, RevenueChange,
       CAST(round(CAST(printf('%.25f', RevenueChange / NULLIF(PrevRevenue, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS RevenueGrowth
FROM (SELECT f.Month, f.Region, f.Department, f.Revenue, p.Revenue AS PrevRevenue,
             CAST(round(CAST(printf('%.25f', f.Revenue - p.Revenue) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS RevenueChange
      FROM fact f
      LEFT JOIN fact p
        ON p.Region IS NOT DISTINCT FROM f.Region AND p.Department IS NOT DISTINCT FROM f.Department
       AND p.Month = strftime(CAST(f.Month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
