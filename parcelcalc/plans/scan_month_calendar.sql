-- Bounds, lookback start, day key and neighbours of every month with scans.
SELECT CAST(strftime(f, '%Y%m') AS INTEGER) AS jahr_monat, f AS erster_tag, CAST(last_day(f) AS DATE) AS letzter_tag,
       CAST(f - INTERVAL 30 DAY AS DATE) AS lookback_start, CAST(strftime(f, '%Y%m%d') AS INTEGER) AS tag_key,
       CASE WHEN month(f) = 1 THEN (year(f) - 1) * 100 + 12 ELSE year(f) * 100 + month(f) - 1 END AS vormonat,
       CASE WHEN month(f) = 12 THEN (year(f) + 1) * 100 + 1 ELSE year(f) * 100 + month(f) + 1 END AS folgemonat
FROM (SELECT DISTINCT CAST(date_trunc('month', ereignis_datum) AS DATE) AS f FROM scan_events)
