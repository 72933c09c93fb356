"""Column expressions and period arithmetic shared by the reports."""
