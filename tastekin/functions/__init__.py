"""Column expressions for rounding, text cleaning, site URLs and HTML field extraction."""
