"""Table definitions and load logic for the three warehouse layers."""
