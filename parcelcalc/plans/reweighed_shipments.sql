-- Shipments whose positive scan weights disagree.
SELECT sendungs_code, count(*) AS scans, min(gewicht) AS min_gewicht, max(gewicht) AS max_gewicht
FROM scan_events WHERE gewicht > 0
GROUP BY sendungs_code HAVING min(gewicht) <> max(gewicht)
