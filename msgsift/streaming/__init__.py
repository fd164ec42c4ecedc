"""Structured Streaming versions of the batch operators, all restartable from their checkpoints."""
