"""Column expressions used across jobs: text cleaning, unit conversion, array maths."""
