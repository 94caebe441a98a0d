"""General-purpose DataFrame operators that remain exact and distributed under key skew."""
