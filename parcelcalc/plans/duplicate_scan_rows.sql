-- Scan rows delivered more than once and how often.
SELECT sendungs_code, gewicht, auftraggeber_ekp, ereignis_datum, verf, teiln, erfasst_ts, count(*) AS anzahl
FROM scan_events GROUP BY ALL HAVING count(*) >= 2
