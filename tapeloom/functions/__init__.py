"""Column expression helpers. Arguments are column names or SQL expressions."""
