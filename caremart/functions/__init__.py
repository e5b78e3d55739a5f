"""Column expressions: text cleaning, cell parsing, dates, numbers, rules and clinical patterns."""
