"""Audit logging for jobs, and the reports built from the audit trail."""
