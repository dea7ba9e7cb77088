"""Column functions: settlement arithmetic, payload text, times and names."""
