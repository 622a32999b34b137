-- Shipments whose weighed scans fall into two or more months of 202508..202608.
SELECT sendungs_code, count(DISTINCT strftime(ereignis_datum, '%Y%m')) AS monate,
       min(CAST(strftime(ereignis_datum, '%Y%m') AS INTEGER)) AS erster_monat,
       max(CAST(strftime(ereignis_datum, '%Y%m') AS INTEGER)) AS letzter_monat
FROM scan_events
WHERE gewicht > 0 AND ereignis_datum BETWEEN DATE '2025-08-01' AND DATE '2026-08-31'
GROUP BY sendungs_code
HAVING count(DISTINCT strftime(ereignis_datum, '%Y%m')) >= 2
