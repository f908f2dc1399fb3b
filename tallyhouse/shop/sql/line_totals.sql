-- Both numbers are rounded from their decimal text.
SELECT *, (price * quantity::DECIMAL(20, 0))::DECIMAL(20, 2) AS total
FROM (
    SELECT
        l_orderkey,
        l_linenumber,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(10, 2)) AS price,
        try_cast(try_cast(l_quantity::VARCHAR AS DECIMAL(12, 0)) AS INT) AS quantity
    FROM lineitem
)
