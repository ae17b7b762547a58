"""Reports on sales, customers, receivables, stock and shipping."""
