SELECT ordinal, "check", severity, failed_rows,
       CASE WHEN passed THEN 'PASS' ELSE 'FLAGGED' END AS result,
       CASE WHEN passed THEN 'good' WHEN severity = 'BLOCKING' THEN 'bad' ELSE 'warn' END AS status
FROM quality
ORDER BY ordinal
