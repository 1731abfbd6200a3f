, b AS (SELECT DISTINCT order_id, product_id FROM lines WHERE quantity >= 1),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / na.n AS confidence_a_to_b,
       orders_together / nb.n AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
