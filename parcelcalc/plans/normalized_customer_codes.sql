-- Every customer text of the event sources and its zero-padded 10-character form.
WITH v AS (SELECT auftraggeber_ekp AS roh FROM scan_events UNION SELECT ekp_no FROM announcements),
p AS (
  SELECT roh,
         CASE WHEN length(roh) >= 10 THEN roh
              WHEN left(roh, 1) IN ('+', '-') THEN left(roh, 1) || lpad(substr(roh, 2), 9, '0')
              ELSE lpad(roh, 10, '0') END AS padded
  FROM v
)
SELECT roh,
       CASE WHEN roh IS NULL THEN NULL
            WHEN roh <> '' AND regexp_replace(roh, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN ' '
            WHEN padded = '0000000000' THEN ' '
            ELSE padded END AS normiert
FROM p
