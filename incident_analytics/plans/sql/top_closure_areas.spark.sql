-- Top three areas per report year by share of closed cases.
-- Views: crimes_2010_2019, crimes_2020_2025 (the two crime report files).
-- The report date must match MM/dd/yyyy hh:mm:ss AM|PM exactly; anything
-- else gives a NULL year, which is a group of its own.
WITH reports AS (
  SELECT date_rptd, area_name, status FROM crimes_2010_2019
  UNION ALL
  SELECT date_rptd, area_name, status FROM crimes_2020_2025
),
parsed AS (
  SELECT
    year(CASE
      WHEN date_rptd RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9] (AM|PM)\\z'
       AND TRY_CAST(substring(date_rptd, 12, 2) AS INT) BETWEEN 1 AND 12
      THEN try_make_timestamp_ntz(
        TRY_CAST(substring(date_rptd, 7, 4) AS INT),
        TRY_CAST(substring(date_rptd, 1, 2) AS INT),
        TRY_CAST(substring(date_rptd, 4, 2) AS INT),
        TRY_CAST(substring(date_rptd, 12, 2) AS INT) % 12
          + CASE WHEN substring(date_rptd, 21, 2) = 'PM' THEN 12 ELSE 0 END,
        TRY_CAST(substring(date_rptd, 15, 2) AS INT),
        TRY_CAST(substring(date_rptd, 18, 2) AS INT))
    END) AS year,
    area_name,
    CASE WHEN status IS NOT NULL AND status NOT IN ('UNK', 'IC') THEN 1 ELSE 0 END AS closed
  FROM reports
),
rates AS (
  SELECT year, area_name,
         try_divide(CAST(SUM(closed) AS DOUBLE), CAST(COUNT(*) AS DOUBLE)) AS closed_rate
  FROM parsed
  GROUP BY year, area_name
),
ranked AS (
  SELECT year, area_name, closed_rate,
         ROW_NUMBER() OVER (PARTITION BY year
                            ORDER BY closed_rate DESC, area_name ASC NULLS FIRST) AS rank
  FROM rates
)
SELECT year, area_name, closed_rate, rank
FROM ranked
WHERE rank <= 3
ORDER BY year ASC NULLS FIRST, rank
