"""Table-level queries and end-to-end file jobs built from the operators."""
