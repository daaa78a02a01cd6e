"""Column expressions for exact money arithmetic, date parsing and JSON extraction."""
