"""Composed plans: feature and training tables, scoring, publishing and model fitting."""
