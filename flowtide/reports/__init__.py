"""Scheduled and on-demand forecasting reports."""
