SELECT * FROM sales_ops
WHERE OrderDate IS NOT NULL
  AND NOT COALESCE(Revenue < 0, FALSE) AND NOT COALESCE(Orders < 0, FALSE)
  AND (Revenue IS NULL OR Orders IS NULL)
