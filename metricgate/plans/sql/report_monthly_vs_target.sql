SELECT Month, rev AS Revenue, tgt AS Target,
       CASE WHEN rev >= tgt THEN 'good' ELSE 'bad' END AS status
FROM (SELECT Month,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
      FROM fact GROUP BY Month)
ORDER BY Month
