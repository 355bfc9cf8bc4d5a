"""Column expressions shared by profiles, kernels and reports."""
