-- Active months, first and last month and customer-since per account.
WITH a AS (
  SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr,
         jahr * 100 + monat AS jahr_monat
  FROM monthly_volume
  WHERE jahr * 100 + monat BETWEEN 202507 AND 202606 AND num_sendung > 0
),
g AS (
  SELECT abrnr, count(DISTINCT jahr_monat) AS aktive_monate, min(jahr_monat) AS erster_monat,
         max(jahr_monat) AS letzter_monat
  FROM a WHERE abrnr IS NOT NULL GROUP BY abrnr
),
since AS (SELECT abrnr, min(kunden_seit) AS since FROM customer_since GROUP BY abrnr)
SELECT g.abrnr, g.aktive_monate, g.erster_monat, g.letzter_monat, s.since AS kunden_seit,
       s.since > g.erster_monat AS seit_nach_erstem
FROM g LEFT JOIN since s ON s.abrnr = g.abrnr
