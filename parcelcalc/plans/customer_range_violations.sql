-- Unusable customer-number values per source column and reason.
WITH v AS (
  SELECT 'scan_events.auftraggeber_ekp' AS quelle, auftraggeber_ekp AS w FROM scan_events
  UNION ALL SELECT 'announcements.ekp_no', ekp_no FROM announcements
  UNION ALL SELECT 'contracts.ekpnr', ekpnr FROM contracts
  UNION ALL SELECT 'customer_groups.ag_ekp', ag_ekp FROM customer_groups
),
c AS (SELECT quelle, CASE WHEN w IS NULL THEN 'null'
              WHEN regexp_replace(w, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'leer'
              WHEN NOT regexp_full_match(regexp_replace(w, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+') THEN 'nicht_numerisch'
              WHEN length(ltrim(regexp_replace(w, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '0')) > 10
                   OR TRY_CAST(regexp_replace(w, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS HUGEINT) NOT BETWEEN 5000000000 AND 7000000000 THEN 'ausserhalb'
         END AS grund FROM v)
SELECT quelle, grund, count(*) AS zeilen FROM c WHERE grund IS NOT NULL GROUP BY quelle, grund
