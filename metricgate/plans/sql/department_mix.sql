SELECT Month, Region, Department, Revenue,
       Revenue / NULLIF(CAST(SUM(CAST(Revenue AS DECIMAL(38, 2))) OVER (PARTITION BY Month, Region) AS DOUBLE), 0) AS Share
FROM fact
