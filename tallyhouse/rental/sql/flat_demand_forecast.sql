-- February's daily mean, which the learned forecast is measured against, and the true counts of March.
WITH placed AS (SELECT store_id, rented_at::DATE AS day FROM rentals JOIN inventory USING (inventory_id)),
stores AS (
    SELECT
        store_id,
        DATE '2025-03-01' + unnest(range(31))::INT AS forecast_date,
        count(*) FILTER (day >= DATE '2025-02-01') / 28 AS flat
    FROM placed
    WHERE store_id IS NOT NULL AND day < DATE '2025-03-01'
    GROUP BY store_id
)
SELECT *, (SELECT count(*) FROM placed WHERE store_id = stores.store_id AND day = forecast_date) AS n_rentals
FROM stores
