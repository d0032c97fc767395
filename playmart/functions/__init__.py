"""Column expressions shared by the plans: time, keys and text."""
