SELECT * REPLACE (ifnull(company_id, md5('')) AS company_id, ifnull(location_id, md5('')) AS location_id)
FROM {{model_jobs}}
