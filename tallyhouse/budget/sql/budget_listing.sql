WITH priced AS (SELECT *, (abs(amount) * 100)::BIGINT AS cents FROM budgets)
SELECT
    * EXCLUDE (cents),
    '$' || if(amount < 0, '-', '') || format('{:,}.{:02d}', cents // 100, cents % 100) AS amount_text,
    year(budget_date)::INT AS budget_year
FROM priced
