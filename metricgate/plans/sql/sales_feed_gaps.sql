, days AS (
    SELECT DISTINCT Region, Department, OrderDate FROM staged
),
expected AS (
    SELECT Region, Department,
           CAST(unnest(generate_series(MIN(OrderDate), (SELECT MAX(OrderDate) FROM days), INTERVAL 1 DAY)) AS DATE) AS day
    FROM days GROUP BY Region, Department
),
missing AS (
    SELECT e.* FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.OrderDate = e.day AND d.Region IS NOT DISTINCT FROM e.Region
                      AND d.Department IS NOT DISTINCT FROM e.Department)
),
numbered AS (
    -- Days in a row keep the same distance to their number.
    SELECT *, day - CAST(row_number() OVER (PARTITION BY Region, Department ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT Region, Department, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days
FROM numbered GROUP BY Region, Department, run
