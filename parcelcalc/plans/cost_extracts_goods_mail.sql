-- Process quantity and cost per account and process level, months 202507..202606,
-- promotional accounts removed (NOT IN drops a NULL account unless the list is empty).
SELECT abr AS abrnr, left(abr, 10) AS ekpnr, prozessebene_id,
       sum(pmenge) AS prozessmenge,
       CAST(sum(fix_kosten) AS DECIMAL(28,2)) AS fixkosten,
       CAST(sum(var_kosten) AS DECIMAL(28,2)) AS varkosten
FROM cost_facts
WHERE monat BETWEEN 202507 AND 202606
  AND produkt_id IN (34, 35)
  AND abr NOT IN (SELECT abrnr FROM excluded_accounts WHERE liste = 'aktionsgeschaeft' AND abrnr IS NOT NULL)
GROUP BY abr, prozessebene_id
