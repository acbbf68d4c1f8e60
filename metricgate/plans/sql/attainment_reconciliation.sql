, reported AS (
    SELECT Region, CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
           CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
    FROM fact GROUP BY Region
),
modelled AS (
    SELECT COALESCE(s.Region, t.Region) AS Region, s.rev, t.tgt
    FROM (SELECT Region, CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev FROM staged GROUP BY Region) s
    FULL OUTER JOIN
         (SELECT Region, CAST(SUM(CAST(RevenueTarget AS DECIMAL(38, 2))) AS DOUBLE) AS tgt FROM kpi_targets GROUP BY Region) t
      ON s.Region IS NOT DISTINCT FROM t.Region
),
unsold AS (
    SELECT Region, CAST(SUM(CAST(RevenueTarget AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
    FROM kpi_targets t
    WHERE NOT EXISTS (SELECT 1 FROM staged_m c
                      WHERE t.Month = c.Month AND t.Region = c.Region AND t.Department = c.Department)
    GROUP BY Region
)
SELECT m.Region, r.rev / NULLIF(r.tgt, 0) AS report_attainment, m.rev / NULLIF(m.tgt, 0) AS model_attainment,
       COALESCE(r.tgt, 0) AS report_target, COALESCE(m.tgt, 0) AS model_target, COALESCE(u.tgt, 0) AS unsold_target,
       COALESCE(m.tgt, 0) - COALESCE(u.tgt, 0) - COALESCE(r.tgt, 0) AS repeated_target
FROM modelled m
LEFT JOIN reported r ON r.Region IS NOT DISTINCT FROM m.Region
LEFT JOIN unsold u ON u.Region IS NOT DISTINCT FROM m.Region
