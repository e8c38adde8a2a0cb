"""Tests for lakemill."""
