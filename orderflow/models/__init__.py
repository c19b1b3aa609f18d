"""Learned and fitted views of the order lines: product segments, sales forecasts, quantity imputation."""
