"""Batch demand forecasting by subcategory or product: diagnostics, models and backtests."""
