SELECT * FROM sales_ops WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0
