"""Fitting, saving, exporting and applying classifiers."""
