-- Burglaries that another report's burglary follows within 14 days and 0.4 km.
WITH b AS (
  SELECT DISTINCT dr_no, area, lat, lon, CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day
  FROM (SELECT dr_no, area, lat, lon, date_occ, crm_cd_desc FROM crimes_2010_2019
        UNION ALL SELECT dr_no, area, lat, lon, date_occ, crm_cd_desc FROM crimes_2020_2025)
  WHERE contains(crm_cd_desc, 'BURGLARY') AND area IS NOT NULL AND lat > 10 AND lon < -100
    AND regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9] (AM|PM)')
    AND try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
followed AS (
  SELECT DISTINCT x.area, x.dr_no
  FROM b x JOIN b y ON y.day - x.day BETWEEN 1 AND 14 AND x.dr_no <> y.dr_no
  WHERE 12742 * asin(least(1, sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2)
        + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) <= 0.4
)
SELECT b.area AS area_id, COUNT(DISTINCT b.dr_no) AS burglaries, COUNT(DISTINCT f.dr_no) AS followed,
       COUNT(DISTINCT f.dr_no) / COUNT(DISTINCT b.dr_no) AS followed_share
FROM b LEFT JOIN followed f ON f.area = b.area AND f.dr_no = b.dr_no
GROUP BY b.area
