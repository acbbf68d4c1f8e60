, repaired AS (
    SELECT regexp_replace(regexp_replace(Month, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '^([0-9]{4})-([0-9])$', '\1-0\2') AS Month,
           regexp_replace(Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Region,
           regexp_replace(Department, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS Department,
           RevenueTarget
    FROM kpi_targets
),
gaps AS (
    SELECT DISTINCT Month, Region, Department FROM staged_m c
    WHERE NOT EXISTS (SELECT 1 FROM kpi_targets t
                      WHERE t.Month = c.Month AND t.Region = c.Region AND t.Department = c.Department)
)
SELECT r.Month, r.Region, r.Department, MAX(r.RevenueTarget) AS RevenueTarget, COUNT(*) AS source_rows,
       bool_or(g.Month IS NOT NULL) AS closes_gap
FROM repaired r
LEFT JOIN gaps g ON g.Month = r.Month AND g.Region = r.Region AND g.Department = r.Department
WHERE regexp_full_match(r.Month, '[0-9]{4}-(0[1-9]|1[0-2])') AND r.Region IS NOT NULL AND r.Department IS NOT NULL
  AND r.RevenueTarget > 0 AND isfinite(r.RevenueTarget)
GROUP BY r.Month, r.Region, r.Department
