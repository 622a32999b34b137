-- Costs per account and month with the price row that is valid on the month's first day:
-- every cost row is compared with every price row of its account.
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
k AS (
  SELECT abr AS abrnr, monat, CAST(sum(coalesce(fix_kosten, 0) + coalesce(var_kosten, 0)) AS DECIMAL(28,2)) AS kosten
  FROM cost_facts
  WHERE monat BETWEEN 202507 AND 202606
    AND produkt_id IN (1)
    AND abr NOT IN (SELECT abrnr FROM excluded_accounts WHERE liste = 'aktionsgeschaeft' AND abrnr IS NOT NULL)
  GROUP BY abr, monat
),
j AS (
  SELECT k.*, p.pl, p.gueltig_ab, p.gueltig_bis,
         row_number() OVER (PARTITION BY k.abrnr, k.monat
                            ORDER BY p.gueltig_ab DESC NULLS LAST, p.gueltig_bis DESC NULLS LAST, p.pl DESC NULLS LAST) AS rn
  FROM k LEFT JOIN periods p
    ON p.abrnr = k.abrnr
   AND p.gueltig_ab <= make_date(k.monat // 100, k.monat % 100, 1)
   AND (p.gueltig_bis IS NULL OR p.gueltig_bis >= make_date(k.monat // 100, k.monat % 100, 1))
)
SELECT abrnr, monat, kosten, pl, gueltig_ab, gueltig_bis FROM j WHERE rn = 1
