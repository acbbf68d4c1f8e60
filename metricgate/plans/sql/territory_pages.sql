, figures AS (
    SELECT Region, CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
           CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
           CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
    FROM fact GROUP BY Region
)
SELECT Region, 'fact_kpi_monthly' AS dataset, 'Business Analytics' AS owner, rev AS Revenue, tgt AS Target,
       prof / NULLIF(rev, 0) AS ProfitMargin, rev / NULLIF(tgt, 0) AS RevenueAttainment,
       CASE WHEN rev >= tgt THEN 'good' ELSE 'bad' END AS status,
       (SELECT COUNT(*) FROM staged s WHERE s.Region IS NOT DISTINCT FROM g.Region) AS validated_rows,
       (SELECT COUNT(*) FROM sales_ops o
        WHERE (OrderDate IS NULL OR o.Revenue < 0 OR Orders < 0)
          AND regexp_replace(o.Region, '^\p{Zs}+|\p{Zs}+$', '', 'g') IS NOT DISTINCT FROM g.Region) AS rejected_rows
FROM figures g
