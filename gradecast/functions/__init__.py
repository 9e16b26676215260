"""Column expressions for time arithmetic, event labels, grade parsing and regression metrics."""
