"""Storage layer: scratch tables, date-partitioned tables and marker files."""
