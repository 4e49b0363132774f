"""Alert settings and early warnings learned from stored readings."""
