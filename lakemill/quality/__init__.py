"""Data quality audits and profiles for the sources and their replicas."""
