"""Domain-agnostic DataFrame operators, such as ranking, lookups and merges, all robust to key skew."""
