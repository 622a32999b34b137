-- Contract-partner rows with customer, document and item joined by hyphens.
SELECT *, coalesce(ekpnr, '') || '-' || coalesce(vbeln, '') || '-' || coalesce(CAST(posnr AS VARCHAR), '') AS identifier
FROM partner_history
