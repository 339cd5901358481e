WITH c AS (SELECT * FROM companies QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_offset DESC) = 1)
SELECT symbol, company_name, sector, industry, listed_at FROM c WHERE company_name IS NOT NULL
