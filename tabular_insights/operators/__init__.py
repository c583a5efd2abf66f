"""Table-in, table-out building blocks; column names are arguments."""
