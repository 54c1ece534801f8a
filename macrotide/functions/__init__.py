"""Column expressions for text, JSON documents, months and numbers."""
