-- Archive rows whose six model features are all present and non-negative.
SELECT date_indice, rr6, t, td, tend, u, dd, ff, hbas, insee, nbas, pmer, pres, valeur, vv, couleur_html, qualificatif, type_valeur FROM pollution_archive WHERE rr6 IS NOT NULL AND rr6 >= 0 AND td IS NOT NULL AND td >= 0 AND dd IS NOT NULL AND dd >= 0 AND ff IS NOT NULL AND ff >= 0 AND valeur IS NOT NULL AND valeur >= 0 AND vv IS NOT NULL AND vv >= 0
