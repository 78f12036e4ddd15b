-- Automobile customers' three priciest urgent lines side by side, latest 100 customers.
WITH lines AS (
    SELECT o.o_custkey, o.o_orderdate, l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_quantity, l.l_extendedprice,
           row_number() OVER (PARTITION BY o.o_custkey
                              ORDER BY l.l_extendedprice DESC NULLS LAST, l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_quantity) AS price_rank
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey
    JOIN customer c ON o.o_custkey = c.c_custkey
    WHERE c.c_mktsegment = 'AUTOMOBILE' AND o.o_orderpriority = '1-URGENT'
),
top3 AS (SELECT * FROM lines WHERE price_rank <= 3),
summary AS (
    SELECT o_custkey,
           max(CAST(o_orderdate AS DATE)) AS last_order_date,
           string_agg(CAST(l_orderkey AS VARCHAR), ', ' ORDER BY price_rank) AS order_numbers,
           CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
           max(CASE WHEN price_rank = 1 THEN l_partkey END) AS part_1_key,
           max(CASE WHEN price_rank = 1 THEN l_quantity END) AS part_1_quantity,
           max(CASE WHEN price_rank = 1 THEN l_extendedprice END) AS part_1_total_spent,
           max(CASE WHEN price_rank = 2 THEN l_partkey END) AS part_2_key,
           max(CASE WHEN price_rank = 2 THEN l_quantity END) AS part_2_quantity,
           max(CASE WHEN price_rank = 2 THEN l_extendedprice END) AS part_2_total_spent,
           max(CASE WHEN price_rank = 3 THEN l_partkey END) AS part_3_key,
           max(CASE WHEN price_rank = 3 THEN l_quantity END) AS part_3_quantity,
           max(CASE WHEN price_rank = 3 THEN l_extendedprice END) AS part_3_total_spent,
           count(*) AS n
    FROM top3
    GROUP BY o_custkey
)
SELECT o_custkey, last_order_date, order_numbers, total_spent,
       part_1_key, part_1_quantity, part_1_total_spent,
       part_2_key, part_2_quantity, part_2_total_spent,
       part_3_key, part_3_quantity, part_3_total_spent
FROM summary
WHERE n = 3
ORDER BY last_order_date DESC NULLS LAST, o_custkey
LIMIT 100
