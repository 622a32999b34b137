-- Per corporate group its active customers with twelve-month shipments and parcel costs.
WITH volume AS (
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
),
extract AS (
-- promotional accounts removed (NOT IN drops a NULL account unless the list is empty).
SELECT abr AS abrnr, left(abr, 10) AS ekpnr, prozessebene_id,
       sum(pmenge) AS prozessmenge,
       CAST(sum(fix_kosten) AS DECIMAL(28,2)) AS fixkosten,
       CAST(sum(var_kosten) AS DECIMAL(28,2)) AS varkosten
FROM cost_facts
WHERE monat BETWEEN 202507 AND 202606
  AND produkt_id IN (1)
  AND abr NOT IN (SELECT abrnr FROM excluded_accounts WHERE liste = 'aktionsgeschaeft' AND abrnr IS NOT NULL)
GROUP BY abr, prozessebene_id
),
facts AS (
  SELECT ekpnr, num_sendung AS n, 0 AS cost FROM volume
  UNION ALL
  SELECT ekpnr, 0, coalesce(fixkosten, 0) + coalesce(varkosten, 0) FROM extract
),
customers AS (
  SELECT ekpnr, sum(n) AS n, sum(cost) AS cost,
         (SELECT min(konzern_code) FROM customer_groups g WHERE g.ag_ekp = facts.ekpnr
            AND (mac_code IS NOT NULL OR konzern_code IS NOT NULL) AND (mac_name IS NOT NULL OR konzern_name IS NOT NULL)) AS konzern,
         (SELECT min(mac_code) FROM customer_groups g WHERE g.ag_ekp = facts.ekpnr
            AND (mac_code IS NOT NULL OR konzern_code IS NOT NULL) AND (mac_name IS NOT NULL OR konzern_name IS NOT NULL)) AS mac
  FROM facts WHERE ekpnr IS NOT NULL GROUP BY ekpnr
)
SELECT CASE WHEN konzern IS NOT NULL THEN 'konzern' WHEN mac IS NOT NULL THEN 'mac' ELSE 'kunde' END AS ebene,
       coalesce(konzern, mac, ekpnr) AS gruppe, count(*) AS kunden,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS sendungen_12m, CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS kosten_12m
FROM customers GROUP BY ALL
