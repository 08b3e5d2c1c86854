"""DataFrame operators that remain exact and parallel under data skew."""
