-- MO codes found together in reports, with their lift.
WITH lists AS (
  SELECT row_number() OVER () AS id, list_distinct(regexp_extract_all(mocodes, '\S+')) AS codes
  FROM (SELECT mocodes FROM crimes_2010_2019 UNION ALL SELECT mocodes FROM crimes_2020_2025)
),
held AS (SELECT id, unnest(codes) AS code FROM lists),
single AS (SELECT code, COUNT(*) AS reports FROM held GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, COUNT(*) AS reports_both,
       any_value(sa.reports) AS reports_a, any_value(sb.reports) AS reports_b,
       COUNT(*) * (SELECT COUNT(DISTINCT id) FROM held)::DOUBLE
         / (any_value(sa.reports)::DOUBLE * any_value(sb.reports)) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.code < b.code
JOIN single sa ON sa.code = a.code JOIN single sb ON sb.code = b.code
GROUP BY a.code, b.code
