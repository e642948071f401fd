"""Column expressions for text, dates, URLs, arrays and HTML."""
