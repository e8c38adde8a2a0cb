"""Jobs that load untyped text from fetched batches or landed files into tables."""
