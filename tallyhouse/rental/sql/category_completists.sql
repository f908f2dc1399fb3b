WITH seen AS (SELECT DISTINCT customer_id, film_id FROM rentals JOIN inventory USING (inventory_id)),
listed AS (SELECT film_id, category_id, count(*) OVER (PARTITION BY category_id) AS n_films FROM film_categories),
unseen AS (
    SELECT customer_id, n_films - count(*) AS n_unseen
    FROM seen JOIN listed USING (film_id)
    GROUP BY customer_id, category_id, n_films
)
SELECT customer_id, count(*) AS n_categories
FROM unseen
WHERE n_unseen = 0
GROUP BY ALL
