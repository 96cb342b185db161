-- Archive rows whose six model features are all present.
SELECT date_indice, rr6, t, td, tend, u, dd, ff, hbas, insee, nbas, pmer, pres, valeur, vv, couleur_html, qualificatif, type_valeur FROM pollution_archive WHERE rr6 IS NOT NULL AND td IS NOT NULL AND dd IS NOT NULL AND ff IS NOT NULL AND valeur IS NOT NULL AND vv IS NOT NULL
