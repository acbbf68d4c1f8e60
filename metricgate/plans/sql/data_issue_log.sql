, trimmed AS (
    SELECT OrderDate, Revenue, Orders, LoadedAt,
           regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
           regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department
    FROM sales_ops
),
faulty AS (
    SELECT *, CASE WHEN OrderDate IS NULL THEN 'missing OrderDate' WHEN Revenue < 0 THEN 'negative Revenue'
                   WHEN Orders < 0 THEN 'negative Orders' WHEN Revenue IS NULL THEN 'missing Revenue'
                   ELSE 'missing Orders' END AS Reason
    FROM trimmed
    WHERE OrderDate IS NULL OR Revenue < 0 OR Orders < 0 OR Revenue IS NULL OR Orders IS NULL
),
resolving AS (
    SELECT OrderDate, Region, Department, MIN(LoadedAt) AS resolved_at
    FROM trimmed WHERE OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0
    GROUP BY OrderDate, Region, Department
)
SELECT f.OrderDate, f.Region, f.Department, f.Reason,
       CASE WHEN f.Reason = 'missing OrderDate' THEN 'Data Engineering'
            WHEN f.Reason LIKE '%Revenue' THEN 'Finance' ELSE 'Sales Operations' END AS owner,
       COUNT(*) AS faulty_rows, MIN(f.LoadedAt) AS opened_at, MIN(r.resolved_at) AS resolved_at
FROM faulty f
LEFT JOIN resolving r ON r.OrderDate = f.OrderDate AND r.Region = f.Region AND r.Department = f.Department
GROUP BY f.OrderDate, f.Region, f.Department, f.Reason
