-- Prices are rounded from their decimal text, and the mean in whole numbers, halves away from zero.
WITH products AS (SELECT p_brand, try_cast(p_retailprice::VARCHAR AS DECIMAL(10, 2)) AS price FROM part),
totals AS (
    SELECT count(*) AS n_products, count(DISTINCT p_brand) AS n_makers, (sum(price) * 100)::HUGEINT AS cents,
        count(price) AS n
    FROM products
)
SELECT
    n_products,
    n_makers,
    ((sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_price
FROM totals
