"""Column expressions for text cleaning, type casting and key generation."""
