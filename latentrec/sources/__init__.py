"""Reading tables and raw rating lines, and writing ratings and results."""
