"""Building blocks for large and lopsided data. They know nothing about satellites."""
