"""Payload parsing and shared column expressions."""
