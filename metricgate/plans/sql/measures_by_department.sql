SELECT COALESCE(s.Department, t.Department) AS Department,
       s.rev AS Revenue, s.prof AS Profit, s.Orders, t.Target,
       s.prof / NULLIF(s.rev, 0) AS ProfitMargin,
       s.rev / NULLIF(s.Orders, 0) AS RevenuePerOrder,
       s.rev / NULLIF(t.Target, 0) AS RevenueAttainment
FROM (SELECT Department,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
             CAST(SUM(Orders) AS BIGINT) AS Orders
      FROM staged_m GROUP BY Department) s
FULL OUTER JOIN
     (SELECT Department, CAST(SUM(CAST(RevenueTarget AS DECIMAL(38, 2))) AS DOUBLE) AS Target
      FROM kpi_targets GROUP BY Department) t
  ON s.Department IS NOT DISTINCT FROM t.Department
