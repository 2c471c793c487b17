"""Column expressions: text cleaning and safe parsing of exported values."""
