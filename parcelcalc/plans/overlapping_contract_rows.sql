-- Accounts listed more than once in one framework contract on 2026-07-01.
SELECT rv_nr AS rahmenvertrag, ab_nr AS abrnr, count(*) AS anzahl, max(rv_begin) AS letzter_beginn
FROM framework_contracts WHERE rv_begin <= 20260701 AND rv_ende >= 20260701
GROUP BY rv_nr, ab_nr HAVING count(*) >= 2
