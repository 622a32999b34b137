-- The twenty accounts with the most shipments in twelve months.
SELECT abrnr, mnt_202507, mnt_202508, mnt_202509, mnt_202510, mnt_202511, mnt_202512, mnt_202601, mnt_202602, mnt_202603, mnt_202604, mnt_202605, mnt_202606, amount_12m,
       TRY_CAST(trim(ekpnr) AS BIGINT) AS kundennummer
FROM (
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
wide AS (
  SELECT b.abrnr, min(auftraggeber_ekp) AS ekpnr, min(auftraggeber_verfahren) AS verfa,
         min(auftraggeber_teilnahme) AS teiln,
         least(min(s.since), min(b.jahr_monat)) AS kunden_seit,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202507), 0) AS BIGINT) AS mnt_202507,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202508), 0) AS BIGINT) AS mnt_202508,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202509), 0) AS BIGINT) AS mnt_202509,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202510), 0) AS BIGINT) AS mnt_202510,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202511), 0) AS BIGINT) AS mnt_202511,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202512), 0) AS BIGINT) AS mnt_202512,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202601), 0) AS BIGINT) AS mnt_202601,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202602), 0) AS BIGINT) AS mnt_202602,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202603), 0) AS BIGINT) AS mnt_202603,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202604), 0) AS BIGINT) AS mnt_202604,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202605), 0) AS BIGINT) AS mnt_202605,
       CAST(coalesce(sum(num_sendung) FILTER (WHERE jahr_monat = 202606), 0) AS BIGINT) AS mnt_202606,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202507), 0) AS vol_202507,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202508), 0) AS vol_202508,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202509), 0) AS vol_202509,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202510), 0) AS vol_202510,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202511), 0) AS vol_202511,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202512), 0) AS vol_202512,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202601), 0) AS vol_202601,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202602), 0) AS vol_202602,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202603), 0) AS vol_202603,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202604), 0) AS vol_202604,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202605), 0) AS vol_202605,
       coalesce(sum(vol_ber * num_sendung) FILTER (WHERE jahr_monat = 202606), 0) AS vol_202606
  FROM b JOIN since s ON s.abrnr = b.abrnr
  GROUP BY b.abrnr
)
SELECT *,
       CASE WHEN kunden_seit <= 202606 THEN mnt_202606 END AS amount_01m,
       CASE WHEN kunden_seit <= 202606 AND (mnt_202606) <> 0 THEN round_even((vol_202606) / (mnt_202606) * 100, 0) / 100 END AS vol_01m_avg,
       CASE WHEN kunden_seit <= 202604 THEN mnt_202604 + mnt_202605 + mnt_202606 END AS amount_03m,
       CASE WHEN kunden_seit <= 202604 AND (mnt_202604 + mnt_202605 + mnt_202606) <> 0 THEN round_even((vol_202604 + vol_202605 + vol_202606) / (mnt_202604 + mnt_202605 + mnt_202606) * 100, 0) / 100 END AS vol_03m_avg,
       CASE WHEN kunden_seit <= 202601 THEN mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606 END AS amount_06m,
       CASE WHEN kunden_seit <= 202601 AND (mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606) <> 0 THEN round_even((vol_202601 + vol_202602 + vol_202603 + vol_202604 + vol_202605 + vol_202606) / (mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606) * 100, 0) / 100 END AS vol_06m_avg,
       CASE WHEN kunden_seit <= 202510 THEN mnt_202510 + mnt_202511 + mnt_202512 + mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606 END AS amount_09m,
       CASE WHEN kunden_seit <= 202510 AND (mnt_202510 + mnt_202511 + mnt_202512 + mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606) <> 0 THEN round_even((vol_202510 + vol_202511 + vol_202512 + vol_202601 + vol_202602 + vol_202603 + vol_202604 + vol_202605 + vol_202606) / (mnt_202510 + mnt_202511 + mnt_202512 + mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606) * 100, 0) / 100 END AS vol_09m_avg,
       CASE WHEN kunden_seit <= 202507 THEN mnt_202507 + mnt_202508 + mnt_202509 + mnt_202510 + mnt_202511 + mnt_202512 + mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606 END AS amount_12m,
       CASE WHEN kunden_seit <= 202507 AND (mnt_202507 + mnt_202508 + mnt_202509 + mnt_202510 + mnt_202511 + mnt_202512 + mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606) <> 0 THEN round_even((vol_202507 + vol_202508 + vol_202509 + vol_202510 + vol_202511 + vol_202512 + vol_202601 + vol_202602 + vol_202603 + vol_202604 + vol_202605 + vol_202606) / (mnt_202507 + mnt_202508 + mnt_202509 + mnt_202510 + mnt_202511 + mnt_202512 + mnt_202601 + mnt_202602 + mnt_202603 + mnt_202604 + mnt_202605 + mnt_202606) * 100, 0) / 100 END AS vol_12m_avg
FROM wide
)
ORDER BY amount_12m DESC NULLS LAST, abrnr LIMIT 20
