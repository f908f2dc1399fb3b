WITH decided AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN length(budget_name) > 100 THEN 'name too long'
            WHEN amount < 0 THEN 'El monto no puede ser negativo'
        END AS error
    FROM change_feed
    WHERE change_type = 'budget_insert'
),
taken AS (
    SELECT budget_id FROM budgets
    UNION SELECT budget_id FROM change_feed WHERE budget_id < 1::BIGINT << 62
    UNION SELECT 0
)
SELECT
    change_id,
    CASE
        WHEN error IS NULL
        THEN (SELECT max(budget_id) FROM taken) + row_number() OVER (PARTITION BY error ORDER BY changed_at, change_id)
    END AS budget_id,
    budget_name, amount, budget_date, error
FROM decided
