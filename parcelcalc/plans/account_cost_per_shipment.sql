-- Twelve-month parcel cost per account divided by its twelve-month shipments.
WITH costs AS (
-- Process quantity and cost per account and process level, months 202507..202606,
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
k AS (
  SELECT abrnr, CAST(sum(coalesce(fixkosten, 0) + coalesce(varkosten, 0)) AS DECIMAL(28,2)) AS kosten
  FROM costs GROUP BY abrnr
),
v AS (
  SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr, sum(num_sendung) AS s
  FROM monthly_volume
  WHERE jahr * 100 + monat BETWEEN 202507 AND 202606
  GROUP BY 1
)
SELECT k.abrnr, k.kosten, CAST(coalesce(v.s, 0) AS BIGINT) AS sendungen,
       CASE WHEN coalesce(v.s, 0) > 0 THEN CAST(k.kosten AS DOUBLE) / coalesce(v.s, 0) END AS kosten_je_sendung
FROM k LEFT JOIN v ON k.abrnr = v.abrnr
