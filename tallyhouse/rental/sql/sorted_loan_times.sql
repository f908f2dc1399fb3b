SELECT store_id, list_sort(list(trunc((epoch_us(returned_at) - epoch_us(rented_at)) / 1e6)::BIGINT)) AS seconds
FROM rentals JOIN inventory USING (inventory_id)
WHERE store_id IS NOT NULL AND rented_at IS NOT NULL AND returned_at IS NOT NULL
GROUP BY store_id
