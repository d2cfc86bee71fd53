"""Reconcile emissions with registry flags: totals, trends, latest flags and the enriched table."""
