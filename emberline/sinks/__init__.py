"""Idempotent output sinks: writing the same micro-batch again leaves the stored data unchanged."""
