"""Idempotent batch jobs. Each reads its inputs and writes tables to a ``Store``."""
