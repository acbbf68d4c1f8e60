SELECT OrderDate, Region, Department, Revenue, Profit, Orders, DataSource,
       CAST(COUNT(*) AS BIGINT) AS copies, MIN(LoadedAt) AS first_loaded, MAX(LoadedAt) AS last_loaded
FROM (SELECT OrderDate,
             regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
             regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
             Revenue, Profit, Orders, DataSource, LoadedAt
      FROM sales_ops WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0)
GROUP BY OrderDate, Region, Department, Revenue, Profit, Orders, DataSource
HAVING COUNT(*) >= 2
