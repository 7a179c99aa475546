"""Preparation of training text for language models: extraction, filtering, de-duplication, mixing and packing."""
