-- Risk level of each case count: 2 above 50, 1 above 10, else 0; null stays null.
SELECT seq, city_code, cases,
       CAST(CASE WHEN cases IS NULL THEN NULL WHEN cases > 50 THEN 2 WHEN cases > 10 THEN 1 ELSE 0 END
            AS INTEGER) AS level
FROM case_reports
