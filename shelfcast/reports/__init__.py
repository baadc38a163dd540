"""Exploratory reports, each computed across all shops and items.

Parameters named `raw` take unvalidated sales rows; those named `sales` take the output of `filter_valid_sales`.
Returns and outliers are included unless a report states otherwise.
"""
