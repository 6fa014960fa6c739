"""Column expressions shared by the operators: splitting, number parsing,
time parsing and lookups.  All of them are built-in Spark expressions."""
