-- Rows, distinct customers and distinct complete accounts per procedure code.
SELECT auftraggeber_verfahren, count(*) AS zeilen, count(DISTINCT auftraggeber_ekp) AS kunden,
       count(DISTINCT CASE WHEN auftraggeber_ekp IS NOT NULL AND auftraggeber_verfahren IS NOT NULL
                            AND auftraggeber_teilnahme IS NOT NULL
                           THEN row(auftraggeber_ekp, auftraggeber_verfahren, auftraggeber_teilnahme) END) AS konten
FROM monthly_volume
GROUP BY auftraggeber_verfahren
