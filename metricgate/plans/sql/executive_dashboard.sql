SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS label, rev AS revenue, prof AS profit, tgt AS target,
       prof / NULLIF(rev, 0) AS margin, rev / NULLIF(tgt, 0) AS attainment,
       CAST(NULL AS BIGINT) AS failed_rows,
       CASE WHEN rev >= tgt THEN 'good' ELSE 'bad' END AS status
FROM (SELECT CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
             CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
      FROM fact)
UNION ALL
SELECT 'month', Month, rev, NULL, tgt, NULL, rev / NULLIF(tgt, 0), NULL,
       CASE WHEN rev >= tgt THEN 'good' ELSE 'bad' END
FROM (SELECT Month,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
      FROM fact GROUP BY Month)
UNION ALL
SELECT 'region', Region, rev, prof, tgt, prof / NULLIF(rev, 0), rev / NULLIF(tgt, 0), NULL,
       CASE WHEN rev >= tgt THEN 'good' ELSE 'bad' END
FROM (SELECT Region,
             CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) AS DOUBLE) AS rev,
             CAST(SUM(CAST(Profit AS DECIMAL(38, 2))) AS DOUBLE) AS prof,
             CAST(SUM(CAST(COALESCE(RevenueTarget, 0) AS DECIMAL(38, 2))) AS DOUBLE) AS tgt
      FROM fact GROUP BY Region)
UNION ALL
SELECT 'check', "check", NULL, NULL, NULL, NULL, NULL, failed_rows,
       CASE WHEN passed THEN 'good' WHEN severity = 'BLOCKING' THEN 'bad' ELSE 'warn' END
FROM quality
