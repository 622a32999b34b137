-- The goods-mail price list and validity per customer and calculation.
WITH kp AS (SELECT DISTINCT abrnr FROM excluded_accounts WHERE liste = 'kleinpaket'),
pc AS (
  SELECT * FROM price_conditions p
  WHERE NOT EXISTS (SELECT 1 FROM kp WHERE kp.abrnr IS NOT DISTINCT FROM p.abrnr)
),
r AS (
  SELECT auftr_geb AS ekpnr, auftr_geb || verf || teiln AS abrnr, verf,
         coalesce(pl, '') AS pl0, coalesce(material, '') AS mat,
         gueltig_ab_l, gueltig_bis_l, gueltig_ab_r, gueltig_bis_r
  FROM pc
),
e AS (
  SELECT *, CASE WHEN pl0 IN ('WP01', 'WP02') THEN pl0 ELSE '' END AS pl
  FROM r
  WHERE regexp_replace(verf, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '62' AND (mat IN ('', 'MT1001', 'MT1002', 'MT1005', 'MT2001', 'MT2002'))
),
periods AS (
  SELECT ekpnr, abrnr, pl,
         CASE WHEN pl <> '' THEN coalesce(gueltig_ab_l, gueltig_ab_r)
              WHEN gueltig_ab_l > gueltig_ab_r THEN gueltig_ab_l
              WHEN gueltig_ab_l < gueltig_ab_r THEN gueltig_ab_r
              WHEN gueltig_ab_l IS NULL THEN gueltig_ab_r
              ELSE gueltig_ab_l END AS gueltig_ab,
         CASE WHEN pl <> '' THEN coalesce(gueltig_bis_l, gueltig_bis_r)
              WHEN gueltig_ab_l > gueltig_ab_r THEN gueltig_bis_l
              WHEN gueltig_ab_l < gueltig_ab_r THEN gueltig_bis_r
              ELSE coalesce(gueltig_bis_r, gueltig_bis_l) END AS gueltig_bis
  FROM e
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ekpnr, abrnr
                                 ORDER BY gueltig_ab DESC NULLS LAST, gueltig_bis DESC NULLS LAST, pl DESC NULLS LAST) AS rn
    FROM periods)
  WHERE rn = 1
),
j AS (SELECT b.*, c.kalknr FROM best b JOIN contracts c ON c.abrnr = b.abrnr WHERE c.kalknr IS NOT NULL)
SELECT ekpnr, kalknr, min(abrnr) AS abrnr,
       arg_min(gueltig_ab, abrnr) FILTER (WHERE gueltig_ab IS NOT NULL) AS gueltig_ab,
       max(gueltig_bis) AS gueltig_bis,
       arg_min(pl, abrnr) FILTER (WHERE pl IS NOT NULL) AS pl
FROM j GROUP BY ekpnr, kalknr
