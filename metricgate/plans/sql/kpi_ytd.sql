SELECT Month, Region, Department, YtdRevenue, YtdTarget,
       CAST(round(CAST(printf('%.25f', YtdRevenue / NULLIF(YtdTarget, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS YtdAttainment
FROM (SELECT Month, Region, Department,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) OVER w AS DOUBLE) AS YtdRevenue,
             CAST(SUM(CAST(RevenueTarget AS DECIMAL(38, 2))) OVER w AS DOUBLE) AS YtdTarget
      FROM fact
      WINDOW w AS (PARTITION BY Region, Department, substr(Month, 1, 4) ORDER BY Month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
