"""I/O for staging tables, published results and intermediate scratch data."""
