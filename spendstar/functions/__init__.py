"""Column expressions: text cleaning, parsing, calendar attributes, money and measures."""
