SELECT u.UserEmail,
       CAST(COUNT(DISTINCT f.Region) AS BIGINT) AS regions,
       CAST(COUNT(f.Region) AS BIGINT) AS cells,
       COALESCE(CAST(SUM(CAST(f.Revenue AS DECIMAL(38, 2))) AS DOUBLE), 0) AS Revenue
FROM (SELECT DISTINCT UserEmail FROM user_region WHERE UserEmail IS NOT NULL) u
LEFT JOIN (SELECT DISTINCT UserEmail, Region FROM user_region) m ON m.UserEmail = u.UserEmail
LEFT JOIN fact f ON f.Region = m.Region
GROUP BY u.UserEmail
