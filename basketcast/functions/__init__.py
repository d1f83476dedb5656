"""Column expressions: dates, week bitmaps, identifiers, labels and numeric guards."""
