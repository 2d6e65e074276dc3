"""Preparation of training text at scale: quality, duplicates, extraction, archives, tokens and packing."""
