SELECT DISTINCT
    change_id,
    change_type,
    CASE
        WHEN change_type = 'budget_insert' AND length(budget_name) > 100 THEN 'name too long'
        WHEN change_type = 'budget_insert' AND amount < 0 THEN 'El monto no puede ser negativo'
        WHEN change_type = 'income_update' AND amount < 0 THEN 'El monto del ingreso no puede ser negativo'
        WHEN change_type = 'budget_delete'
            AND budget_id IN (SELECT budget_id FROM budgets INTERSECT SELECT budget_id FROM expenses)
        THEN 'No se puede eliminar un presupuesto con gastos asociados'
    END AS error
FROM change_feed
WHERE change_type IN ('budget_insert', 'budget_delete', 'income_update')
