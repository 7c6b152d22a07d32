SELECT * REPLACE ((gesperrt IS TRUE)::INT AS gesperrt, NULL::INT AS bild, NULL::INT AS zeilenversion) FROM artikel
