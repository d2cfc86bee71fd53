"""Incremental processing of corrections published after the original reports."""
