, delivered AS (
    SELECT strftime(OrderDate, '%Y-%m') AS Month,
           regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
           regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department, DataSource, LoadedAt,
           COALESCE(OrderDate IS NOT NULL AND Revenue >= 0 AND Orders >= 0, FALSE) AS valid,
           COALESCE(OrderDate IS NULL OR Revenue < 0 OR Orders < 0, FALSE) AS rejected
    FROM sales_ops
),
cells AS (
    SELECT Month, Region, Department, COUNT(*) AS delivered_rows, COUNT(*) FILTER (valid) AS valid_rows,
           COUNT(*) FILTER (rejected) AS rejected_rows, COUNT(*) FILTER (NOT valid AND NOT rejected) AS null_dropped_rows,
           COALESCE(list_sort(list(DISTINCT DataSource) FILTER (valid AND DataSource IS NOT NULL)), []) AS sources,
           MAX(LoadedAt) FILTER (valid) AS last_loaded
    FROM delivered GROUP BY Month, Region, Department
),
staged_counts AS (
    SELECT Month, Region, Department, COUNT(*) AS staged_rows FROM staged_m GROUP BY Month, Region, Department
)
SELECT c.Month, c.Region, c.Department, c.delivered_rows, COALESCE(s.staged_rows, 0) AS staged_rows,
       c.valid_rows - COALESCE(s.staged_rows, 0) AS repeated_rows, c.rejected_rows, c.null_dropped_rows,
       c.sources, c.last_loaded, f.Revenue
FROM cells c
LEFT JOIN staged_counts s ON s.Month = c.Month AND s.Region IS NOT DISTINCT FROM c.Region
                         AND s.Department IS NOT DISTINCT FROM c.Department
LEFT JOIN fact f ON f.Month = c.Month AND f.Region IS NOT DISTINCT FROM c.Region
                AND f.Department IS NOT DISTINCT FROM c.Department
