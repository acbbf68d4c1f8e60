SELECT * FROM fact f
WHERE EXISTS (SELECT 1 FROM user_region u
              WHERE u.UserEmail = 'cfo@corp.example' AND u.Region = f.Region)
ORDER BY Month, Region, Department
