-- Total shipments per account over all months, rounded to two significant digits.
WITH t AS (
  SELECT abrnr, CAST(coalesce(sum(num_sendung), 0) AS BIGINT) AS s
  FROM (SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr, num_sendung FROM monthly_volume)
  WHERE abrnr IS NOT NULL GROUP BY abrnr
)
SELECT abrnr, s AS sendungen,
       CASE WHEN length(CAST(s AS VARCHAR)) <= 2 THEN s
            ELSE CAST(round_even(s / pow(10, length(CAST(s AS VARCHAR)) - 2), 0) * pow(10, length(CAST(s AS VARCHAR)) - 2) AS BIGINT)
       END AS gerundet
FROM t
