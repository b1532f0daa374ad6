"""Machine learning models for graphs and sparse matrices."""
