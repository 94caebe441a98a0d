"""Column expressions: text cleaning, lenient parsing and string similarity."""
