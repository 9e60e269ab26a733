"""Column expressions for text, numbers and periods. They return null on invalid input instead of raising."""
