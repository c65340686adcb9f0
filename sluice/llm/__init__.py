"""Operators that prepare text for training language models: filtering, near-duplicate removal, formatting, packing."""
