"""Dimensional models, reports, the quality gate and whole-warehouse runs."""
