SELECT OrderDate, Region, Department,
       CAST(round(CAST(printf('%.25f', rev) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS Revenue, CAST(round(CAST(printf('%.25f', prof) AS DECIMAL(38, 25)), 2) AS DOUBLE) + 0 AS Profit, Orders,
       CAST(round(CAST(printf('%.25f', prof / NULLIF(rev, 0)) AS DECIMAL(38, 25)), 4) AS DOUBLE) + 0 AS ProfitMargin
FROM (SELECT OrderDate, Region, Department,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
             CAST(SUM(Orders) AS BIGINT) AS Orders
      FROM staged GROUP BY OrderDate, Region, Department)
