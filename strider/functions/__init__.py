"""Column expressions: JSON fields, instants, number text, distances."""
