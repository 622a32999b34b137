-- Price-condition rows, those on the small-parcel list (NULL matching NULL) and those kept.
WITH kp AS (SELECT DISTINCT abrnr FROM excluded_accounts WHERE liste = 'kleinpaket'),
m AS (
  SELECT EXISTS (SELECT 1 FROM kp WHERE kp.abrnr IS NOT DISTINCT FROM p.abrnr) AS hit FROM price_conditions p
)
SELECT count(*) AS zeilen, count(*) FILTER (WHERE hit) AS entfernt, count(*) FILTER (WHERE NOT hit) AS verbleibend FROM m
