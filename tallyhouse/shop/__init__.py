"""Shop reports: product and maker catalogue statistics, and order line totals."""
