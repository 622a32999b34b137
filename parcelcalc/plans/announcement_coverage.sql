-- Weighed shipments per month, announced ones and those re-owned by their announcement.
WITH months AS (
  SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS jahr_monat, CAST(d AS DATE) AS f, CAST(last_day(d) AS DATE) AS l
  FROM range(TIMESTAMP '2025-08-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) t(d)
),
s AS (
  SELECT m.jahr_monat, e.*,
         row_number() OVER (PARTITION BY e.sendungs_code, m.jahr_monat
                            ORDER BY e.ereignis_datum DESC, e.gewicht DESC, e.auftraggeber_ekp DESC NULLS LAST,
                                     e.verf DESC NULLS LAST, e.teiln DESC NULLS LAST) AS rn
  FROM scan_events e JOIN months m ON e.ereignis_datum BETWEEN m.f AND m.l
  WHERE e.gewicht > 0
),
a AS (
  SELECT m.jahr_monat, x.*,
         row_number() OVER (PARTITION BY x.shipment_code, m.jahr_monat
                            ORDER BY x.load_dtm DESC, x.ekp_no DESC NULLS LAST, x.verf DESC NULLS LAST,
                                     x.teiln DESC NULLS LAST) AS rn
  FROM announcements x JOIN months m ON CAST(x.load_dtm AS DATE) BETWEEN m.f - INTERVAL 30 DAY AND m.l
),
att AS (
  SELECT s.sendungs_code, s.jahr_monat, s.gewicht, s.auftraggeber_ekp AS scan_ekp, a.ekp_no AS announced_ekp,
         coalesce(a.ekp_no, s.auftraggeber_ekp) AS owner, a.shipment_code IS NOT NULL AS announced,
         CASE WHEN a.ekp_no IS NOT NULL THEN a.verf ELSE s.verf END AS ov,
         CASE WHEN a.ekp_no IS NOT NULL THEN a.teiln ELSE s.teiln END AS ot
  FROM s LEFT JOIN a ON a.shipment_code = s.sendungs_code AND a.jahr_monat = s.jahr_monat AND a.rn = 1
  WHERE s.rn = 1
)
SELECT jahr_monat, count(*) AS sendungen, count(*) FILTER (WHERE announced) AS angekuendigt,
       count(*) FILTER (WHERE announced_ekp IS NOT NULL AND (scan_ekp IS NULL OR announced_ekp <> scan_ekp)) AS umgeschluesselt,
       count(*) FILTER (WHERE announced) / count(*) AS anteil_angekuendigt
FROM att GROUP BY jahr_monat
