-- Weeks with far more reports of a crime code in an area than the 52 weeks before.
WITH kept AS (
  SELECT area, crm_cd, CAST(date_trunc('week', try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS week
  FROM (SELECT area, crm_cd, date_rptd FROM crimes_2010_2019
        UNION ALL SELECT area, crm_cd, date_rptd FROM crimes_2020_2025)
  WHERE area IS NOT NULL AND crm_cd IS NOT NULL
    AND regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9] (AM|PM)')
    AND try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
counts AS (SELECT area, crm_cd, week, COUNT(*) AS n FROM kept GROUP BY ALL),
judged AS (
  SELECT c.area, c.crm_cd, c.week, c.n, coalesce(SUM(p.n), 0)::BIGINT AS s, coalesce(SUM(p.n * p.n), 0)::BIGINT AS q
  FROM counts c LEFT JOIN counts p
    ON p.area = c.area AND p.crm_cd = c.crm_cd AND p.week < c.week AND p.week >= c.week - 364
  WHERE c.week >= (SELECT MIN(week) FROM kept) + 364 AND c.n >= 3
  GROUP BY ALL
)
SELECT area AS area_id, crm_cd AS crime_code, week AS week_start, n AS incidents,
       s / 52 AS baseline_mean, sqrt(52 * q - s * s) / 52 AS baseline_sd
FROM judged WHERE 52 * n > s AND (52 * n - s) * (52 * n - s) > 9 * (52 * q - s * s)
