-- The mean is rounded in whole numbers, halves away from zero.
WITH languages AS (
    SELECT language_id, min(language_name) AS language_name, (sum(rental_rate) * 100)::HUGEINT AS cents,
        count(rental_rate) AS n
    FROM films
    WHERE language_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    language_id,
    language_name,
    ((sign(cents) * ((20000 * abs(cents) + n) // nullif(2 * n, 0)))::BIGINT * 0.000001)::DECIMAL(8, 6) AS avg_rate
FROM languages
