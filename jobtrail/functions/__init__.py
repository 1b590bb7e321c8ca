"""Column expressions shared by every job: text guards and parsers."""
