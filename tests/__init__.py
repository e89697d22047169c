"""Test suite for lakeferry."""
