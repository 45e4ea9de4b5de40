"""Column expressions for field parsing, text cleaning and timezone-naive timestamp arithmetic."""
