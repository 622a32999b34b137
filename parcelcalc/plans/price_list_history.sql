-- Per customer and calculation: every price list that applied, with its first and last day.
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
  SELECT *, CASE WHEN pl0 IN ('PA01', 'PA02', 'PB10', 'PD04', 'PF20') THEN pl0 ELSE '' END AS pl
  FROM r
  WHERE regexp_replace(verf, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '01' AND (mat IN ('', 'MT1001', 'MT1002', 'MT1005', 'MT2001', 'MT2002') OR regexp_matches(pl0, '[QLZ]'))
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
valid AS (
  SELECT DISTINCT p.ekpnr, c.kalknr, p.abrnr, p.pl, p.gueltig_ab, p.gueltig_bis
  FROM periods p JOIN contracts c USING (abrnr)
  WHERE c.kalknr IS NOT NULL AND p.gueltig_ab IS NOT NULL AND (p.gueltig_bis IS NULL OR p.gueltig_bis >= p.gueltig_ab)
),
days AS (
  SELECT ekpnr, kalknr, gueltig_ab AS tag FROM valid
  UNION
  SELECT ekpnr, kalknr, gueltig_bis + 1 FROM valid WHERE gueltig_bis IS NOT NULL
),
applied AS (
  SELECT d.ekpnr, d.kalknr, d.tag, v.pl
  FROM days d LEFT JOIN valid v
    ON v.ekpnr = d.ekpnr AND v.kalknr = d.kalknr AND v.gueltig_ab <= d.tag AND (v.gueltig_bis IS NULL OR v.gueltig_bis >= d.tag)
  QUALIFY row_number() OVER (PARTITION BY d.ekpnr, d.kalknr, d.tag
    ORDER BY v.abrnr, v.gueltig_ab DESC, v.gueltig_bis DESC NULLS LAST, v.pl DESC) = 1
),
starts AS (
  SELECT * FROM applied
  QUALIFY pl IS DISTINCT FROM lag(pl) OVER (PARTITION BY ekpnr, kalknr ORDER BY tag)
),
ended AS (
  SELECT *, lead(tag) OVER (PARTITION BY ekpnr, kalknr ORDER BY tag) - 1 AS bis FROM starts
)
SELECT ekpnr, kalknr, tag AS gueltig_ab, bis AS gueltig_bis, pl FROM ended WHERE pl IS NOT NULL
