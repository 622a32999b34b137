-- Rows and columns of every input table.
SELECT 'scan_events' AS dataset, count(*) AS zeilen, CAST(7 AS INTEGER) AS spalten FROM scan_events
UNION ALL
SELECT 'announcements' AS dataset, count(*) AS zeilen, CAST(5 AS INTEGER) AS spalten FROM announcements
UNION ALL
SELECT 'cost_facts' AS dataset, count(*) AS zeilen, CAST(8 AS INTEGER) AS spalten FROM cost_facts
UNION ALL
SELECT 'cost_drivers' AS dataset, count(*) AS zeilen, CAST(5 AS INTEGER) AS spalten FROM cost_drivers
UNION ALL
SELECT 'monthly_volume' AS dataset, count(*) AS zeilen, CAST(7 AS INTEGER) AS spalten FROM monthly_volume
UNION ALL
SELECT 'customer_since' AS dataset, count(*) AS zeilen, CAST(3 AS INTEGER) AS spalten FROM customer_since
UNION ALL
SELECT 'excluded_accounts' AS dataset, count(*) AS zeilen, CAST(3 AS INTEGER) AS spalten FROM excluded_accounts
UNION ALL
SELECT 'framework_contracts' AS dataset, count(*) AS zeilen, CAST(5 AS INTEGER) AS spalten FROM framework_contracts
UNION ALL
SELECT 'contracts' AS dataset, count(*) AS zeilen, CAST(6 AS INTEGER) AS spalten FROM contracts
UNION ALL
SELECT 'price_conditions' AS dataset, count(*) AS zeilen, CAST(15 AS INTEGER) AS spalten FROM price_conditions
UNION ALL
SELECT 'customer_groups' AS dataset, count(*) AS zeilen, CAST(7 AS INTEGER) AS spalten FROM customer_groups
UNION ALL
SELECT 'partner_history' AS dataset, count(*) AS zeilen, CAST(8 AS INTEGER) AS spalten FROM partner_history
