-- Every archive row, unchanged.
SELECT date_indice, rr6, t, td, tend, u, dd, ff, hbas, insee, nbas, pmer, pres, valeur, vv, couleur_html, qualificatif, type_valeur FROM pollution_archive
