"""DataFrame building blocks designed to handle data skew."""
