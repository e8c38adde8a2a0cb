"""LLM training data preparation: corpus filtering, deduplication, mixing, packing and storage.

The rest of the library does not depend on this package.
"""
