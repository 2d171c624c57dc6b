"""Text corpus preparation for LLM training: filtering, deduplication, privacy, tokenization and audits."""
