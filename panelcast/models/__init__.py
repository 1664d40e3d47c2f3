"""Forecasting models and the Spark plans for model selection.

A *model* is fitted to a series with given parameters. A *family* is a strategy for choosing those
parameters: grid search, stepwise search or a single fit. All families share the same output tables.
"""
