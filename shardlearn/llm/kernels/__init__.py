"""The array arithmetic that tasks apply to one batch of texts or vectors."""
