-- Contract-partner assignments that differ between those valid on 2025-07-01 and on 2026-07-01.
WITH valid AS (
  SELECT d.tag, p.*, row_number() OVER (PARTITION BY d.tag, ekpnr, vbeln, posnr
                                        ORDER BY gueltig_von DESC, gueltig_bis DESC, partner_rolle DESC NULLS LAST,
                                                 partner_ekp DESC NULLS LAST) AS rn
  FROM partner_history p JOIN (VALUES (DATE '2025-07-01'), (DATE '2026-07-01')) d(tag) ON d.tag BETWEEN gueltig_von AND gueltig_bis
),
states AS (
  SELECT ekpnr, vbeln, posnr,
         count(*) FILTER (WHERE tag = DATE '2025-07-01') AS before, count(*) FILTER (WHERE tag = DATE '2026-07-01') AS after,
         max(partner_rolle) FILTER (WHERE tag = DATE '2025-07-01') AS rolle_vorher, max(partner_ekp) FILTER (WHERE tag = DATE '2025-07-01') AS partner_vorher,
         max(partner_rolle) FILTER (WHERE tag = DATE '2026-07-01') AS rolle_jetzt, max(partner_ekp) FILTER (WHERE tag = DATE '2026-07-01') AS partner_jetzt
  FROM valid WHERE rn = 1
  GROUP BY ekpnr, vbeln, posnr
)
SELECT ekpnr, vbeln, posnr, CASE WHEN before = 0 THEN 'neu' WHEN after = 0 THEN 'beendet' ELSE 'geaendert' END AS aenderung,
       rolle_vorher, partner_vorher, rolle_jetzt, partner_jetzt
FROM states
WHERE before <> after OR rolle_vorher IS DISTINCT FROM rolle_jetzt OR partner_vorher IS DISTINCT FROM partner_jetzt
