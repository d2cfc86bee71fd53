"""Reporting layer: views, headline metrics, dashboard datasets and the top-emitter report."""
