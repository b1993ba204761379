"""Domain-independent query patterns: skew-safe joins and windows, iterative graph algorithms and pagination."""
