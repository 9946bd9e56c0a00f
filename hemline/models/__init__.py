"""Regression models and cross-validation for total and weekly demand."""
