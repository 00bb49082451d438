"""Malicious request detection: labelling, feature engineering, classifiers and model diagnostics."""
