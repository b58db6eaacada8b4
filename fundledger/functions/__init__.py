"""Column expressions shared by the reports: codes, measures and categories."""
