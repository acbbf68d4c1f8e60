SELECT r.DataSource, r.raw_rows, r.rejected_rows, r.null_dropped,
       COALESCE(s.staged_rows, 0) AS staged_rows, COALESCE(s.staged_revenue, 0) AS staged_revenue
FROM (SELECT DataSource, CAST(COUNT(*) AS BIGINT) AS raw_rows,
             CAST(COUNT(*) FILTER (WHERE OrderDate IS NULL OR Revenue < 0 OR Orders < 0) AS BIGINT) AS rejected_rows,
             CAST(COUNT(*) FILTER (WHERE OrderDate IS NOT NULL AND NOT COALESCE(Revenue < 0, FALSE)
                                     AND NOT COALESCE(Orders < 0, FALSE)
                                     AND (Revenue IS NULL OR Orders IS NULL)) AS BIGINT) AS null_dropped
      FROM sales_ops GROUP BY DataSource) r
LEFT JOIN (SELECT DataSource, CAST(COUNT(*) AS BIGINT) AS staged_rows,
                  round(CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE), 2) AS staged_revenue
           FROM staged GROUP BY DataSource) s
  ON r.DataSource IS NOT DISTINCT FROM s.DataSource
