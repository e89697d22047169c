"""Tests for data source readers and writers."""
