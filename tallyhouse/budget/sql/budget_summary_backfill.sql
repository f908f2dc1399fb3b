WITH granted AS (SELECT budget_date AS day, count(*) AS n FROM budgets GROUP BY ALL),
spent AS (SELECT spent_at::DATE AS day, sum(amount) AS total FROM expenses GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(day), DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS summary_date
    FROM (SELECT day FROM granted UNION ALL SELECT day FROM spent)
)
SELECT
    summary_date,
    (SELECT coalesce(sum(n), 0) FROM granted WHERE coalesce(day, DATE '-infinity') <= summary_date)::BIGINT
        AS n_budgets,
    (SELECT sum(total) FROM spent WHERE coalesce(day, DATE '-infinity') <= summary_date)::DECIMAL(20, 2)
        AS total_expenses
FROM days
