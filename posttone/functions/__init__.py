"""Column functions: text cleaning, wire time parsing and formatting, labels and exact rounding."""
