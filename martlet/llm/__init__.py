"""Preparation of training data for language models: filters, de-duplication,
tokens, packing and chat formatting over documents, embeddings and conversations."""
