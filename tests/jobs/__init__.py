"""Tests for job outputs, failure handling, recovery and idempotency."""
