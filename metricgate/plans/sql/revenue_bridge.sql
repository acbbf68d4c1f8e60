, paired AS (
    SELECT COALESCE(n.Month, e.Month) AS Month, COALESCE(n.Region, e.Region) AS Region,
           COALESCE(n.Revenue, 0) AS r1, COALESCE(n.Orders, 0) AS o1, COALESCE(e.Revenue, 0) AS r0, COALESCE(e.Orders, 0) AS o0
    FROM fact n
    FULL OUTER JOIN (SELECT strftime(CAST(Month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS Month,
                            Region, Department, Revenue, Orders FROM fact) e
      ON n.Month = e.Month AND n.Region IS NOT DISTINCT FROM e.Region AND n.Department IS NOT DISTINCT FROM e.Department
),
split AS (
    SELECT Month, Region, r1 - r0 AS change,
           CASE WHEN o0 > 0 AND o1 > 0 THEN (o1 - o0) * r0 / o0 ELSE 0 END AS volume_effect,
           CASE WHEN o0 > 0 AND o1 > 0 THEN r1 - r0 - (o1 - o0) * r0 / o0 ELSE 0 END AS value_effect,
           CASE WHEN o0 = 0 THEN r1 - r0 ELSE 0 END AS gained,
           CASE WHEN o0 > 0 AND o1 = 0 THEN r1 - r0 ELSE 0 END AS lost
    FROM paired
)
SELECT Month, Region, SUM(change) AS change, SUM(volume_effect) AS volume_effect, SUM(value_effect) AS value_effect,
       SUM(gained) AS gained, SUM(lost) AS lost
FROM split s
WHERE EXISTS (SELECT 1 FROM fact f WHERE f.Month = s.Month AND f.Region IS NOT DISTINCT FROM s.Region)
  AND EXISTS (SELECT 1 FROM fact f WHERE f.Region IS NOT DISTINCT FROM s.Region
              AND f.Month = strftime(CAST(s.Month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
GROUP BY Month, Region
