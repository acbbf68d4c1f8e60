SELECT raw_rows, staged_rows, rejected_rows, null_dropped_rows, kpi_rows,
       raw_rows - staged_rows - rejected_rows AS duplicates_removed
FROM (SELECT
        (SELECT COUNT(*) FROM sales_ops) AS raw_rows,
        (SELECT COUNT(*) FROM staged) AS staged_rows,
        (SELECT COUNT(*) FROM sales_ops WHERE OrderDate IS NULL OR Revenue < 0 OR Orders < 0) AS rejected_rows,
        (SELECT COUNT(*) FROM sales_ops
         WHERE OrderDate IS NOT NULL AND NOT COALESCE(Revenue < 0, FALSE)
           AND NOT COALESCE(Orders < 0, FALSE) AND (Revenue IS NULL OR Orders IS NULL)) AS null_dropped_rows,
        (SELECT COUNT(*) FROM fact) AS kpi_rows)
