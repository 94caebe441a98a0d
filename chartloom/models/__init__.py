"""Training examples, popularity models and their evaluation."""
