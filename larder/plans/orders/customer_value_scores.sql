-- Customers graded by last order date, number of orders and money spent.
WITH figures AS (
    SELECT o_custkey, CAST(max(o_orderdate) AS DATE) AS last_order_date, count(*) AS orders,
           coalesce(sum(CAST(o_totalprice AS DECIMAL(18,2))), 0) AS total_value
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY 1
)
SELECT o_custkey, last_order_date, orders, CAST(total_value AS DOUBLE) AS total_value,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM figures
