SELECT count(*) AS total_orders, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'shipped') AS shipped, count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled, count(*) FILTER (WHERE status = 'returned') AS returned
FROM (SELECT DISTINCT * FROM shop_orders)
