SELECT s.OrderDate, s.Region, s.Department, s.Revenue, s.Profit, s.Orders, s.DataSource,
       s.Month, t.RevenueTarget
FROM staged_m s
LEFT JOIN kpi_targets t
  ON s.Month = t.Month AND s.Region = t.Region AND s.Department = t.Department
