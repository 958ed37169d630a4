"""Composed plans: layer jobs and the report plans run over raw drop tables."""
