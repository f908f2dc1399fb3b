WITH calls AS (SELECT DISTINCT * FROM change_feed WHERE change_type = 'rental_insert'),
keyed AS (
    SELECT
        *,
        rental_id IS NULL
            OR rental_id IN (SELECT rental_id FROM rentals)
            OR row_number() OVER (PARTITION BY rental_id ORDER BY changed_at, change_id) > 1 AS bad_key
    FROM calls
),
decided AS (
    SELECT
        *,
        CASE
            WHEN bad_key THEN 'bad key'
            WHEN customer_id IS NULL THEN NULL
            WHEN customer_id IN (SELECT rentals.customer_id FROM rentals ANTI JOIN payments USING (rental_id))
                OR row_number() OVER (PARTITION BY customer_id, bad_key ORDER BY changed_at, change_id) > 1
            THEN 'El cliente tiene saldo pendiente y no puede realizar un nuevo alquiler.'
        END AS error
    FROM keyed
)
SELECT
    change_id, rental_id, customer_id, staff_id, error,
    CASE
        WHEN error IS NULL AND staff_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY staff_id, error ORDER BY changed_at, change_id)
    END AS staff_count
FROM decided
