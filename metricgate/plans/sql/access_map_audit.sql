SELECT UserEmail, Region, copies, region_in_fact
FROM (SELECT UserEmail, Region, CAST(COUNT(*) AS BIGINT) AS copies,
             COALESCE(Region IN (SELECT Region FROM fact WHERE Region IS NOT NULL), FALSE) AS region_in_fact
      FROM user_region GROUP BY UserEmail, Region)
WHERE copies > 1 OR NOT region_in_fact
