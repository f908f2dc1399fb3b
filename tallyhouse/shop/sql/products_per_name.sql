SELECT min(p_name) AS product_name, count(*) AS n_products
FROM part
GROUP BY lower(strip_accents(p_name))
