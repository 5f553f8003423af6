"""Reading and writing review tables and files."""
