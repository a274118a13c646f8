"""Preparation of language-model training data: near-copies, repeats, filters, tokens, chat."""
