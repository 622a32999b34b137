-- Accounts with two or more contract rows and the lists, calculations and holders they name.
SELECT abrnr, count(*) AS zeilen, count(DISTINCT pl) AS preislisten, count(DISTINCT kalknr) AS kalkulationen,
       count(DISTINCT rv_ekp) AS inhaber
FROM contracts GROUP BY abrnr HAVING count(*) >= 2
