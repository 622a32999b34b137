-- Active accounts without a customer-since month and their twelve-month shipments.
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
SELECT abrnr, CAST(coalesce(sum(num_sendung), 0) AS BIGINT) AS sendungen
FROM b
WHERE NOT EXISTS (SELECT 1 FROM since s WHERE s.abrnr = b.abrnr)
GROUP BY abrnr
