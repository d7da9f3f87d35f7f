"""Structured Streaming forms of reconciliation and write-back."""
