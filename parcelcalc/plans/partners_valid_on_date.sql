-- Contract-partner rows valid on 2026-07-01.
SELECT * FROM partner_history WHERE gueltig_von <= DATE '2026-07-01' AND gueltig_bis >= DATE '2026-07-01'
