"""Table models: silver cleaning, the gold star schema and season analytics."""
