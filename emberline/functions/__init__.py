"""Column functions for text, numbers and time."""
