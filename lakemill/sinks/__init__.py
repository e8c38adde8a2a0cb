"""Target tables with atomic writes, backed by Parquet folders, a catalog or a relational database."""
