-- Customers grouped by the month of their first order, with their orders in every later month.
WITH placed AS (
    SELECT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, CAST(o_totalprice AS DECIMAL(18,2)) AS price
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
firsts AS (SELECT o_custkey, min(month) AS cohort_month FROM placed GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_customers,
           unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM placed)) + 1)) AS months_later
    FROM cohorts
),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later,
           count(DISTINCT o_custkey) AS customers, sum(price) AS price
    FROM placed JOIN firsts USING (o_custkey) GROUP BY 1, 2
)
SELECT cohort_month, CAST(months_later AS INTEGER) AS months_later, cohort_customers,
       coalesce(customers, 0) AS active_customers, coalesce(customers, 0) / cohort_customers AS active_share,
       CAST(coalesce(price, 0) AS DOUBLE) AS order_value
FROM grid LEFT JOIN active USING (cohort_month, months_later)
