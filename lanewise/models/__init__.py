"""Predictive models for orders, volumes and customers.

Each job trains on historical data up to a cutoff date and predicts the period after it, alongside
the actual outcome where known. The output therefore serves as both a backtest and a forecast.
"""
