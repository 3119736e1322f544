"""Column expressions shared by the loaders, checks and reports."""
