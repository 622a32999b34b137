-- Earliest and latest scan day and announcement load time.
SELECT 'scan_events' AS quelle, CAST(min(ereignis_datum) AS TIMESTAMP) AS min_datum, CAST(max(ereignis_datum) AS TIMESTAMP) AS max_datum
FROM scan_events
UNION ALL
SELECT 'announcements', min(load_dtm), max(load_dtm) FROM announcements
