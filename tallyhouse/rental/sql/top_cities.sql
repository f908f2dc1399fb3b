WITH newcomers AS (
    SELECT city_id, count(*) AS n_customers
    FROM renters
    WHERE is_active = 1 AND created_at >= TIMESTAMP '2025-01-01'
    GROUP BY ALL
),
cities AS (SELECT city_id, min(city_name) AS city_name FROM renters GROUP BY ALL)
SELECT city_id, city_name, n_customers, row_number() OVER (ORDER BY n_customers DESC, city_id)::INT AS place
FROM newcomers JOIN cities USING (city_id)
QUALIFY place <= 3
