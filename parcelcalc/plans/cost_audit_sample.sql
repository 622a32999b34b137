-- Twenty accounts per process level with the smallest exponential random numbers, whose rate is the cost.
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
u AS (
  SELECT prozessebene_id, abrnr, coalesce(fixkosten, 0) + coalesce(varkosten, 0) AS kosten,
         (CAST(('0x' || left(md5('42|' || abrnr || '|' || prozessebene_id), 12)) AS BIGINT) + 0.5) / pow(16, 12) AS u
  FROM k WHERE abrnr IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY prozessebene_id ORDER BY -ln(u) / CAST(kosten AS DOUBLE), abrnr) AS rang
  FROM u WHERE kosten > 0
)
SELECT prozessebene_id, CAST(rang AS INTEGER) AS rang, abrnr, CAST(kosten AS DECIMAL(28,2)) AS kosten FROM r WHERE rang <= 20
