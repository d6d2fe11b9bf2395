"""Preparation of text for training language models: cleaning, filtering, formatting and mixing."""
