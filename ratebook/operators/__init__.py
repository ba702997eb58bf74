"""Domain-independent, skew-tolerant operators: joins, window functions, graph algorithms and searches."""
