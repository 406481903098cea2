"""Text preprocessing for LLM training: formatting, filtering, deduplication and tokenization."""
