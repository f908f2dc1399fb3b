WITH posted AS (
    SELECT budget_id, count(*) AS n_posted, if(count(amount) = count(*), sum(amount), NULL) AS charge
    FROM (
        SELECT budget_id, amount, spent_at FROM outside_expenses
        EXCEPT ALL
        SELECT budget_id, amount, spent_at FROM expenses
    )
    GROUP BY budget_id
),
ours AS (
    SELECT budget_id, {budget_name: budget_name, amount: if(n_posted > 0, amount - charge, amount)::DECIMAL(20, 2),
        budget_date: budget_date} AS stored
    FROM budgets LEFT JOIN posted USING (budget_id)
),
theirs AS (
    SELECT DISTINCT budget_id, {budget_name: budget_name, amount: amount::DECIMAL(20, 2),
        budget_date: budget_date} AS offered
    FROM outside_budgets
),
decided AS (
    SELECT
        *,
        CASE
            WHEN stored IS NOT DISTINCT FROM offered THEN 'none'
            WHEN stored IS NULL THEN 'insert'
            WHEN offered IS NULL THEN 'delete'
            ELSE 'update'
        END AS action,
        CASE
            WHEN action IN ('insert', 'update') AND length(offered.budget_name) > 100 THEN 'name too long'
            WHEN action = 'insert' AND offered.amount < 0 THEN 'El monto no puede ser negativo'
            WHEN action = 'delete' AND (n_posted > 0 OR budget_id IN (SELECT budget_id FROM expenses))
            THEN 'No se puede eliminar un presupuesto con gastos asociados'
        END AS error
    FROM ours FULL JOIN theirs USING (budget_id) FULL JOIN posted USING (budget_id)
)
SELECT budget_id, action, error, unnest(if(error IS NULL, offered, stored)), coalesce(n_posted, 0) AS n_posted
FROM decided
