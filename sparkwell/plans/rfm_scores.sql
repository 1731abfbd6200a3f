, anchor AS (SELECT max(order_date) AS a FROM co),
per AS (SELECT customer_id, CAST(date_diff('day', max(order_date), (SELECT a FROM anchor)) AS INTEGER) AS recency_days,
               count(DISTINCT order_id) AS frequency, round(sum(revenue), 2) AS monetary
        FROM lines GROUP BY 1),
s AS (SELECT *,
        CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
        CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
        CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
      FROM per)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_total_score
FROM s
