"""Column expressions shared by many jobs: business codes, dates, numbers and text."""
