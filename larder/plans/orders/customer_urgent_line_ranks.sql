-- Long form of each automobile customer's three priciest urgent lines.
WITH lines AS (
    SELECT o.o_custkey, o.o_orderdate, l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_quantity, l.l_extendedprice,
           row_number() OVER (PARTITION BY o.o_custkey
                              ORDER BY l.l_extendedprice DESC NULLS LAST, l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_quantity) AS price_rank
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey
    JOIN customer c ON o.o_custkey = c.c_custkey
    WHERE c.c_mktsegment = 'AUTOMOBILE' AND o.o_orderpriority = '1-URGENT'
)
SELECT o_custkey, CAST(price_rank AS INTEGER) AS price_rank, l_orderkey, l_partkey, l_quantity, l_extendedprice,
       CAST(o_orderdate AS DATE) AS o_orderdate
FROM lines WHERE price_rank <= 3
