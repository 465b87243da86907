"""Table I/O: schema definitions, CSV files, the layered warehouse and scratch storage."""
