-- The trailing horizons of the account profile for twelve reference dates, each from its own twelve months.
WITH r AS (
  SELECT CAST(d AS DATE) AS stichtag, CAST(strftime(d - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS k1, CAST(strftime(d - INTERVAL 3 MONTH, '%Y%m') AS INTEGER) AS k3, CAST(strftime(d - INTERVAL 6 MONTH, '%Y%m') AS INTEGER) AS k6, CAST(strftime(d - INTERVAL 9 MONTH, '%Y%m') AS INTEGER) AS k9, CAST(strftime(d - INTERVAL 12 MONTH, '%Y%m') AS INTEGER) AS k12
  FROM range(TIMESTAMP '2025-08-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH) t(d)
),
v AS (
  SELECT *, auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr, jahr * 100 + monat AS jahr_monat
  FROM monthly_volume
),
s AS (SELECT abrnr, min(kunden_seit) AS since FROM customer_since WHERE kunden_seit IS NOT NULL GROUP BY abrnr),
g AS (
  SELECT r.stichtag, v.abrnr, v.auftraggeber_ekp AS ekpnr, v.auftraggeber_verfahren, v.auftraggeber_teilnahme, min(v.jahr_monat) AS erster, k1, k3, k6, k9, k12,
         coalesce(sum(num_sendung) FILTER (WHERE jahr_monat >= k1), 0) AS a1, coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat >= k1), 0) AS v1,
         coalesce(sum(num_sendung) FILTER (WHERE jahr_monat >= k3), 0) AS a3, coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat >= k3), 0) AS v3,
         coalesce(sum(num_sendung) FILTER (WHERE jahr_monat >= k6), 0) AS a6, coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat >= k6), 0) AS v6,
         coalesce(sum(num_sendung) FILTER (WHERE jahr_monat >= k9), 0) AS a9, coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat >= k9), 0) AS v9,
         coalesce(sum(num_sendung) FILTER (WHERE jahr_monat >= k12), 0) AS a12, coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat >= k12), 0) AS v12
  FROM r JOIN v ON v.jahr_monat >= r.k12 AND v.jahr_monat <= r.k1
  WHERE v.abrnr IS NOT NULL AND v.abrnr NOT IN (SELECT abrnr FROM excluded_accounts WHERE abrnr IS NOT NULL)
  GROUP BY r.stichtag, v.abrnr, v.auftraggeber_ekp, v.auftraggeber_verfahren, v.auftraggeber_teilnahme, k1, k3, k6, k9, k12
),
x AS (SELECT g.*, least(s.since, erster) AS seit FROM g JOIN s USING (abrnr))
SELECT stichtag, abrnr, ekpnr, seit AS kunden_seit,
       CASE WHEN seit <= k1 THEN CAST(a1 AS BIGINT) END AS amount_01m,
       CASE WHEN seit <= k1 AND a1 <> 0 THEN round_even(v1 / a1 * 100, 0) / 100 END AS vol_01m_avg,
       CASE WHEN seit <= k3 THEN CAST(a3 AS BIGINT) END AS amount_03m,
       CASE WHEN seit <= k3 AND a3 <> 0 THEN round_even(v3 / a3 * 100, 0) / 100 END AS vol_03m_avg,
       CASE WHEN seit <= k6 THEN CAST(a6 AS BIGINT) END AS amount_06m,
       CASE WHEN seit <= k6 AND a6 <> 0 THEN round_even(v6 / a6 * 100, 0) / 100 END AS vol_06m_avg,
       CASE WHEN seit <= k9 THEN CAST(a9 AS BIGINT) END AS amount_09m,
       CASE WHEN seit <= k9 AND a9 <> 0 THEN round_even(v9 / a9 * 100, 0) / 100 END AS vol_09m_avg,
       CASE WHEN seit <= k12 THEN CAST(a12 AS BIGINT) END AS amount_12m,
       CASE WHEN seit <= k12 AND a12 <> 0 THEN round_even(v12 / a12 * 100, 0) / 100 END AS vol_12m_avg
FROM x
