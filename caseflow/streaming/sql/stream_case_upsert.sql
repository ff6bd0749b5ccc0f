SELECT c.*, w.ingestion_timestamp FROM silver_cases c JOIN winning_captures w USING (numero_processo)
