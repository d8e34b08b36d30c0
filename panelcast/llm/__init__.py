"""Operators that prepare text and conversations for training language models."""
