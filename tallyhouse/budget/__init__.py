"""Budget management: balance reports, change feed processing for budgets, expenses and incomes, and periodic jobs."""
