"""Output storage: lake tables, scratch tables, relational databases and CSV files."""
