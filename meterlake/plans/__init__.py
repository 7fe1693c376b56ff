"""Idempotent batch jobs that apply operators, write tables and report results."""
