-- Profiled accounts summed per framework holder, else per own customer.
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
),
p AS (
  SELECT b.abrnr, coalesce(sum(num_sendung), 0) AS s, coalesce(sum(vol_ber * num_sendung), 0) AS v
  FROM b JOIN since ON since.abrnr = b.abrnr GROUP BY b.abrnr
),
h AS (SELECT abrnr, min(rv_ekp) AS holder FROM contracts WHERE rv_ekp IS NOT NULL GROUP BY abrnr)
SELECT coalesce(h.holder, left(p.abrnr, 10)) AS ekpnr, count(*) AS konten,
       CAST(sum(s) AS BIGINT) AS sendungen_12m, sum(v) AS volumen_12m
FROM p LEFT JOIN h ON h.abrnr = p.abrnr
GROUP BY 1
