"""Column expressions: parsing, text cleaning, calendars and air-quality bands."""
