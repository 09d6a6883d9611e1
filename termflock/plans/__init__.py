"""Utilities for scalable query plans: checkpointing, size-aware joins and ordering."""
