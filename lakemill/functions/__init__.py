"""Column expressions for ERP codes, timestamps and amounts."""
