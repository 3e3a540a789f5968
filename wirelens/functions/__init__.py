"""Column-level building blocks: text, sentiment and time expressions."""
