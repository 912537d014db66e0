"""Small machine learning models over silver and gold, each evaluated on held-out data."""
