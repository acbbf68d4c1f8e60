SELECT row_number() OVER (ORDER BY rev DESC NULLS LAST, first_month ASC NULLS LAST,
                                   Region ASC NULLS LAST) AS position,
       Region, first_month, rev AS Revenue, prof AS Profit, tgt AS Target,
       prof / NULLIF(rev, 0) AS ProfitMargin, rev / NULLIF(tgt, 0) AS RevenueAttainment,
       CASE WHEN rev >= tgt THEN 'good' ELSE 'bad' END AS status
FROM (SELECT Region, MIN(Month) AS first_month,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
             CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
      FROM fact GROUP BY Region)
