-- Cost lines, quantity and cost per booking month and product over the whole table.
SELECT monat, produkt_id, count(*) AS zeilen, sum(pmenge) AS prozessmenge,
       CAST(sum(fix_kosten) AS DECIMAL(28,2)) AS fixkosten,
       CAST(sum(var_kosten) AS DECIMAL(28,2)) AS varkosten
FROM cost_facts
GROUP BY monat, produkt_id
