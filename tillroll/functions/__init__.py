"""Column expressions for parsing, money, text and deterministic random draws."""
