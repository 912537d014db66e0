"""Business reports on the star schema, either published or computed from silver."""
