"""Structured Streaming versions of the live counters, payment desk, audit sink and request intake."""
