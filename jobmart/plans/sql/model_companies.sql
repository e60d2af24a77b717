SELECT DISTINCT md5(company_name) AS company_id, company_name
FROM {{winning_rows}}
WHERE company_name IS NOT NULL
