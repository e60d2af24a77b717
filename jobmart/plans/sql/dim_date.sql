SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    quarter(day)::INTEGER AS quarter, isodow(day)::INTEGER AS day_of_week
FROM {{posting_days}}
