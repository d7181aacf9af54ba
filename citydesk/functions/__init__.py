"""Column expressions. Invalid input returns null instead of raising an error."""
