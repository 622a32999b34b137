-- Cost drivers' units and volume beside the recorded shipments, per parcel account and month.
WITH drivers AS (
SELECT left(abr, 10) AS ekpnr, abr AS abrnr, monat,
       CASE WHEN absatz IS NULL THEN NULL ELSE volumen / absatz END AS raummass,
       volumen, absatz, menge
FROM (
  SELECT abr, monat,
         sum(coalesce(absatz, 0) * coalesce(volumen, 0)) AS volumen,
         nullif(sum(CASE WHEN volumen IS NOT NULL THEN coalesce(absatz, 0) END), 0) AS absatz,
         sum(coalesce(absatz, 0)) AS menge
  FROM cost_drivers
  WHERE produkt = 'paket' AND monat <= 202606
  GROUP BY abr, monat
)
),
d AS (SELECT abrnr, monat, menge, raummass FROM drivers WHERE monat BETWEEN 202507 AND 202606 AND substr(abrnr, 11, 2) = '01'),
v AS (
  SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr, jahr * 100 + monat AS monat,
         sum(num_sendung) AS sendungen,
         sum(vol_ber * num_sendung) / nullif(sum(num_sendung) FILTER (WHERE vol_ber IS NOT NULL), 0) AS volumen_je_sendung
  FROM monthly_volume WHERE jahr * 100 + monat BETWEEN 202507 AND 202606
  GROUP BY 1, 2 HAVING substr(abrnr, 11, 2) = '01'
)
SELECT coalesce(d.abrnr, v.abrnr) AS abrnr, coalesce(d.monat, v.monat) AS monat, menge, sendungen,
       coalesce(menge, 0) - coalesce(sendungen, 0) AS differenz, raummass, volumen_je_sendung,
       raummass / nullif(volumen_je_sendung, 0) AS verhaeltnis
FROM d FULL JOIN v ON d.abrnr = v.abrnr AND d.monat = v.monat
