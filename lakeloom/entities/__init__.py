"""Business entities, their keys and their relationships."""
