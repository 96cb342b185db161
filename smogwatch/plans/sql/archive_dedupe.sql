-- Distinct archive rows with their number of copies.
SELECT date_indice, rr6, t, td, tend, u, dd, ff, hbas, insee, nbas, pmer, pres, valeur, vv, couleur_html, qualificatif, type_valeur, count(*) AS copies FROM pollution_archive GROUP BY ALL
