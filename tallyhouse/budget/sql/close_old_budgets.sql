SELECT
    * REPLACE (if(budget_date < DATE '2024-04-01', 'CERRADO', budget_status) AS budget_status),
    coalesce(budget_date < DATE '2024-04-01', false) AS logged
FROM budgets
