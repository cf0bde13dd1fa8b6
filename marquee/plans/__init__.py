"""Composite jobs built from the operators: catalogue reports and profiles."""
