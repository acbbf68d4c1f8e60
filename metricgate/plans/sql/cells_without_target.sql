SELECT DISTINCT Month, Region, Department FROM staged_m c
WHERE NOT EXISTS (SELECT 1 FROM kpi_targets t
                  WHERE t.Month = c.Month AND t.Region = c.Region AND t.Department = c.Department)
