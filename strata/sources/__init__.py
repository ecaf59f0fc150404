"""Readers for feeds, landing drops and layer tables."""
