WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL)
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, i.quantity, i.unit_price,
       CAST(round(i.unit_price * 1.18, 2) AS DECIMAL(14,2)) AS taxed_price
FROM shop_order_items i JOIN o USING (order_id)
