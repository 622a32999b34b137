-- Shipments and volume per account and closed month with the customer-since month.
WITH raw AS (
  SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr,
         auftraggeber_ekp, auftraggeber_verfahren, auftraggeber_teilnahme,
         jahr * 100 + monat AS jahr_monat, vol_ber, num_sendung
  FROM monthly_volume
  WHERE jahr * 100 + monat BETWEEN 202507 AND 202606
),
b AS (
  SELECT * FROM raw
  WHERE abrnr IS NOT NULL
    AND abrnr NOT IN (SELECT abrnr FROM excluded_accounts WHERE abrnr IS NOT NULL)
),
since AS (
  SELECT abrnr, min(kunden_seit) AS since FROM customer_since
  WHERE kunden_seit IS NOT NULL GROUP BY abrnr
)
SELECT b.jahr_monat, b.abrnr, min(auftraggeber_ekp) AS ekpnr, min(auftraggeber_verfahren) AS verfa,
       min(auftraggeber_teilnahme) AS teiln,
       CASE WHEN s.since IS NULL THEN NULL WHEN s.since < b.jahr_monat THEN s.since ELSE b.jahr_monat END AS kunden_seit,
       sum(vol_ber * num_sendung) AS vol_ber, sum(num_sendung) AS num_sendung
FROM b LEFT JOIN since s ON s.abrnr = b.abrnr
GROUP BY b.jahr_monat, b.abrnr, s.since
