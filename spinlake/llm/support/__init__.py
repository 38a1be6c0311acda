"""Shared helpers for corpus operators: column expressions and executor-side array operations."""
