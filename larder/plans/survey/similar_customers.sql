WITH chosen AS (
    SELECT DISTINCT customer_id, tag_id
    FROM customer_survey
    WHERE is_active AND tag_id IN (SELECT tag_id FROM recipe_tags)
), sizes AS (
    SELECT customer_id, count(*) AS size FROM chosen GROUP BY customer_id
), shared AS (
    SELECT a.customer_id, b.customer_id AS other_id, count(*) AS both_chose
    FROM chosen a JOIN chosen b ON a.tag_id = b.tag_id AND a.customer_id <> b.customer_id
    GROUP BY ALL
), similar_pairs AS (
    SELECT s.customer_id, other_id, both_chose / (x.size + y.size - both_chose) AS similarity
    FROM shared s
    JOIN sizes x ON x.customer_id = s.customer_id
    JOIN sizes y ON y.customer_id = other_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, other_id) AS place
    FROM similar_pairs
)
SELECT customer_id, CAST(place AS INTEGER) AS rank, other_id, similarity FROM ranked WHERE place <= 5
