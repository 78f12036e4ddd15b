-- Revenue per part from automobile customers' urgent orders.
SELECT l.l_partkey,
       count(*) AS lines,
       count(DISTINCT o.o_custkey) AS customers,
       sum(l.l_quantity) AS quantity,
       CAST(sum(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
WHERE c.c_mktsegment = 'AUTOMOBILE' AND o.o_orderpriority = '1-URGENT'
GROUP BY 1
