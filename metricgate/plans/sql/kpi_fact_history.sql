, arrivals AS (
    SELECT OrderDate, Region, Department, Revenue, Profit, Orders, MIN(LoadedAt) AS arrival
    FROM (SELECT OrderDate,
                 regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
                 regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
                 Revenue, Profit, Orders, DataSource, LoadedAt
          FROM sales_ops WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0)
    GROUP BY OrderDate, Region, Department, Revenue, Profit, Orders, DataSource
),
refreshes AS (
    -- Every working day at 11:00 UTC, from before the first arrival until after the last.
    SELECT due FROM (
        SELECT unnest(generate_series(date_trunc('day', lo) + INTERVAL 11 HOUR, hi + INTERVAL 5 DAY, INTERVAL 1 DAY)) AS due
        FROM (SELECT MIN(arrival) AS lo, MAX(arrival) AS hi FROM arrivals))
    WHERE isodow(due) < 6
),
published AS (
    -- Each refresh adds up all rows that had arrived by then.
    SELECT strftime(OrderDate, '%Y-%m') AS Month, Region, Department, due,
           CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS Revenue,
           CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS Profit,
           CAST(SUM(Orders) AS BIGINT) AS Orders
    FROM arrivals JOIN refreshes ON arrival < due
    GROUP BY ALL
),
changes AS (
    SELECT * FROM published
    WINDOW cell AS (PARTITION BY Month, Region, Department ORDER BY due)
    QUALIFY row_number() OVER cell = 1
         OR (Revenue, Profit, Orders) IS DISTINCT FROM (lag(Revenue) OVER cell, lag(Profit) OVER cell, lag(Orders) OVER cell)
)
SELECT Month, Region, Department, due AS published_at,
       lead(due) OVER (PARTITION BY Month, Region, Department ORDER BY due) AS replaced_at,
       Revenue, Profit, Orders
FROM changes
