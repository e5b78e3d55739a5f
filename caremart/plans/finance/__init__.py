"""Income, budgets, sales, tariffs, claims and market size."""
