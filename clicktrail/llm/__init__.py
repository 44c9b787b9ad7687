"""Preparing text, conversations and vectors for model training, at corpus scale."""
