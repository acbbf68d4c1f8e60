SELECT * FROM kpi_targets t
WHERE NOT EXISTS (SELECT 1 FROM staged_m c
                  WHERE t.Month = c.Month AND t.Region = c.Region AND t.Department = c.Department)
