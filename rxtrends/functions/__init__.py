"""Column expressions: parsing, drug codes, array arithmetic and test statistics."""
