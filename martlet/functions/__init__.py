"""Column expressions: text cleanup, calendar and money arithmetic."""
