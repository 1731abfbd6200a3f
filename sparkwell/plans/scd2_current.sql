SELECT customer_id, customer_name, segment, country, city, state, postal_code, region, version, effective_date
FROM history WHERE is_current
