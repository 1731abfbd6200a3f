SELECT customer_id, customer_name, segment, country, city, state, postal_code, region, version, effective_date
FROM history WHERE effective_date <= DATE '2023-02-15' AND (end_date IS NULL OR DATE '2023-02-15' < end_date)
