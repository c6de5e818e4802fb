"""Column expressions for code matching, row classification and identifiers."""
