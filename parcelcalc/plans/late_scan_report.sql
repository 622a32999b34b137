-- Scan rows loaded after their event month closed, and the longest delay, per month.
SELECT CAST(strftime(ereignis_datum, '%Y%m') AS INTEGER) AS jahr_monat, count(*) AS zeilen,
       count(*) FILTER (WHERE erfasst_ts >= date_trunc('month', ereignis_datum) + INTERVAL 1 MONTH) AS spaet,
       count(*) FILTER (WHERE erfasst_ts >= date_trunc('month', ereignis_datum) + INTERVAL 1 MONTH) / count(*) AS anteil_spaet,
       CAST(max(date_diff('day', ereignis_datum, CAST(erfasst_ts AS DATE))) AS INTEGER) AS max_verzug_tage
FROM scan_events GROUP BY 1
