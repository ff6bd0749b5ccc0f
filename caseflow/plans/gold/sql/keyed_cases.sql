SELECT *, substr(numero_processo, 1, 7) AS raiz, substr(numero_processo, 17, 4) AS origem FROM court_cases
