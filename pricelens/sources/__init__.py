"""Readers and writers: raw CSV feeds, exchange-rate payloads, stored tables."""
