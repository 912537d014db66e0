"""Text preprocessing operators for LLM training. The warehouse does not depend on them."""
