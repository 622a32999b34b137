-- Each level is a query of its own over all cost rows.
WITH k AS (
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
c AS (SELECT abrnr, min(kalknr) AS kalknr FROM contracts GROUP BY abrnr),
g AS (
  SELECT ag_ekp, min(konzern_code) AS gruppe FROM customer_groups
  WHERE (mac_code IS NOT NULL OR konzern_code IS NOT NULL) AND (mac_name IS NOT NULL OR konzern_name IS NOT NULL)
  GROUP BY ag_ekp
),
x AS (SELECT k.*, kalknr, gruppe FROM k LEFT JOIN c ON c.abrnr = k.abrnr LEFT JOIN g ON g.ag_ekp = k.ekpnr)
SELECT 'gesamt' AS ebene, NULL AS schluessel, CAST(count(DISTINCT abrnr) + max(CASE WHEN abrnr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS konten, sum(prozessmenge) AS prozessmenge, CAST(sum(fixkosten) AS DECIMAL(38,2)) AS fixkosten, CAST(sum(varkosten) AS DECIMAL(38,2)) AS varkosten FROM x HAVING count(*) > 0
UNION ALL
SELECT 'gruppe', gruppe, CAST(count(DISTINCT abrnr) + max(CASE WHEN abrnr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS konten, sum(prozessmenge) AS prozessmenge, CAST(sum(fixkosten) AS DECIMAL(38,2)) AS fixkosten, CAST(sum(varkosten) AS DECIMAL(38,2)) AS varkosten FROM x GROUP BY gruppe
UNION ALL
SELECT 'kunde', ekpnr, CAST(count(DISTINCT abrnr) + max(CASE WHEN abrnr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS konten, sum(prozessmenge) AS prozessmenge, CAST(sum(fixkosten) AS DECIMAL(38,2)) AS fixkosten, CAST(sum(varkosten) AS DECIMAL(38,2)) AS varkosten FROM x GROUP BY ekpnr
UNION ALL
SELECT 'kalkulation', kalknr, CAST(count(DISTINCT abrnr) + max(CASE WHEN abrnr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS konten, sum(prozessmenge) AS prozessmenge, CAST(sum(fixkosten) AS DECIMAL(38,2)) AS fixkosten, CAST(sum(varkosten) AS DECIMAL(38,2)) AS varkosten FROM x GROUP BY kalknr
UNION ALL
SELECT 'konto', abrnr, CAST(count(DISTINCT abrnr) + max(CASE WHEN abrnr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS konten, sum(prozessmenge) AS prozessmenge, CAST(sum(fixkosten) AS DECIMAL(38,2)) AS fixkosten, CAST(sum(varkosten) AS DECIMAL(38,2)) AS varkosten FROM x GROUP BY abrnr
