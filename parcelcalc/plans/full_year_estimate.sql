-- Twelve-month shipments, volume and parcel cost per account, divided by the part of a year
-- (by the season of accounts that were customers in 202507) that its history covers.
WITH b AS (
  SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr, auftraggeber_ekp AS ekpnr,
         auftraggeber_verfahren AS verfa, jahr * 100 + monat AS m, num_sendung AS n, vol_ber * num_sendung AS v
  FROM monthly_volume
  WHERE jahr * 100 + monat BETWEEN 202507 AND 202606
),
p AS (
  SELECT abrnr, min(ekpnr) AS ekpnr, min(verfa) AS verfa, least(min(since), min(m)) AS kunden_seit,
         coalesce(sum(n), 0) AS n, coalesce(sum(v), 0) AS v
  FROM b JOIN (SELECT abrnr, min(kunden_seit) AS since FROM customer_since WHERE kunden_seit IS NOT NULL GROUP BY abrnr) USING (abrnr)
  WHERE abrnr NOT IN (SELECT abrnr FROM excluded_accounts WHERE abrnr IS NOT NULL)
  GROUP BY abrnr
),
season AS (
  SELECT p.verfa, b.m, sum(b.n) AS n FROM b JOIN p USING (abrnr) WHERE p.kunden_seit <= 202507 GROUP BY ALL
),
covered AS (
  SELECT p.*, CASE
           WHEN kunden_seit <= 202507 THEN 1.0::DOUBLE
           WHEN (SELECT sum(s.n) FROM season s WHERE s.verfa = p.verfa) > 0
             THEN coalesce((SELECT sum(s.n) FROM season s WHERE s.verfa = p.verfa AND s.m >= p.kunden_seit), 0)::DOUBLE
                  / (SELECT sum(s.n) FROM season s WHERE s.verfa = p.verfa)
           ELSE (2026 * 12 + 7 - (kunden_seit // 100 * 12 + kunden_seit % 100)) / 12.0::DOUBLE END AS anteil
  FROM p
),
k AS (
  SELECT abr AS abrnr, sum(coalesce(fix_kosten, 0)) + sum(coalesce(var_kosten, 0)) AS kosten
  FROM cost_facts
  WHERE monat BETWEEN 202507 AND 202606 AND produkt_id = 1
    AND abr NOT IN (SELECT abrnr FROM excluded_accounts WHERE liste = 'aktionsgeschaeft' AND abrnr IS NOT NULL)
  GROUP BY abr
)
SELECT c.abrnr, ekpnr, verfa, kunden_seit, anteil,
       CASE WHEN anteil > 0 THEN n / anteil END AS sendungen_jahr,
       CASE WHEN anteil > 0 THEN v / anteil END AS volumen_jahr,
       CASE WHEN anteil > 0 THEN k.kosten::DOUBLE / anteil END AS kosten_jahr
FROM covered c LEFT JOIN k ON k.abrnr = c.abrnr
