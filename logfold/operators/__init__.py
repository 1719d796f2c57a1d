"""DataFrame operators that are independent of record format and robust to key skew."""
