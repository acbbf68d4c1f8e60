SELECT CAST(COUNT(*) AS BIGINT) AS cells, COUNT(*) = 0 AS passed
FROM (SELECT DISTINCT Month, Region, Department FROM staged_m) c
JOIN (SELECT Month, Region, Department FROM kpi_targets
      GROUP BY Month, Region, Department HAVING COUNT(*) > 1) t
  ON c.Month = t.Month AND c.Region = t.Region AND c.Department = t.Department
