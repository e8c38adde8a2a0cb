"""Definitions of the sync jobs: what each one reads, computes and writes."""
