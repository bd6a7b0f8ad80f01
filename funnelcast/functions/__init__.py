"""Column expressions for dates and times, arithmetic, text and deterministic sampling."""
