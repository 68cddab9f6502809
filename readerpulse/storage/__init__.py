"""Storage for published tables, incrementally updated tables, CSV files and intermediate results."""
