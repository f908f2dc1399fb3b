SELECT rental_id, 'Se eliminó el alquiler con ID: ' || rental_id AS message, min(changed_at) AS notified_at
FROM change_feed SEMI JOIN rentals USING (rental_id)
WHERE change_type = 'rental_delete'
GROUP BY rental_id
