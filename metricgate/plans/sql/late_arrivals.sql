, arrivals AS (
    SELECT OrderDate, Region, Department, Revenue, Profit, Orders, DataSource,
           MIN(LoadedAt) AS arrival, strftime(OrderDate, '%Y-%m') AS Month
    FROM (SELECT OrderDate,
                 regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
                 regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
                 Revenue, Profit, Orders, DataSource, LoadedAt
          FROM sales_ops WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0)
    GROUP BY ALL
)
SELECT Month, CAST(COUNT(*) AS BIGINT) AS staged_rows,
       CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       COALESCE(round(CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) FILTER (WHERE late) AS DOUBLE), 2), 0) AS late_revenue
FROM (SELECT *, arrival >= make_timestamptz(year(CAST(Month || '-01' AS DATE) + INTERVAL 1 MONTH),
                                            month(CAST(Month || '-01' AS DATE) + INTERVAL 1 MONTH),
                                            6, 0, 0, 0, 'UTC') AS late
      FROM arrivals)
GROUP BY Month
