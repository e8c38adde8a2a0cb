"""Multi-level analysis of approved bills of materials (BOMs)."""
