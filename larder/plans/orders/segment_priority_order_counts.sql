-- Orders, customers and order value by market segment and order priority.
SELECT c.c_mktsegment, o.o_orderpriority,
       count(*) AS orders,
       count(DISTINCT o.o_custkey) AS customers,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS total_price
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY 1, 2
