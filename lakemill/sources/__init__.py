"""Readers for the lake, relational databases, landed text files and fetched text batches."""
