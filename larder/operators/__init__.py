"""Domain-agnostic DataFrame operators: merges, intervals, constraint checks and graph algorithms."""
