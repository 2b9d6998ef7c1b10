"""Structured Streaming upkeep of staging and of the per-market means."""
