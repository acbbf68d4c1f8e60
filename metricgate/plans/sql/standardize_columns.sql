SELECT OrderDate,
       regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
       regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
       Revenue, Profit, Orders, DataSource
FROM sales_ops
