SELECT row_number() OVER (ORDER BY Month ASC NULLS LAST, Region ASC NULLS LAST,
                                   Department ASC NULLS LAST) AS position, *
FROM fact
