WITH calls AS (SELECT DISTINCT * FROM change_feed WHERE change_type = 'budget_delete'),
decided AS (
    SELECT
        change_id,
        budget_id,
        CASE
            WHEN budget_id IS NULL OR budget_id NOT IN (SELECT budget_id FROM budgets) THEN 'not_found'
            WHEN budget_id IN (SELECT budget_id FROM expenses) THEN 'refused'
            WHEN row_number() OVER (PARTITION BY budget_id ORDER BY changed_at, change_id) = 1 THEN 'deleted'
            ELSE 'not_found'
        END AS outcome
    FROM calls
)
SELECT *, if(outcome = 'refused', 'No se puede eliminar un presupuesto con gastos asociados', NULL) AS error
FROM decided
