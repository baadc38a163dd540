"""Reusable DataFrame transformations.

Sales can be heavily skewed toward a single item, shop or duplicated row. Operators therefore
aggregate before they join, window or collect, which leaves each item with at most one row per
shop and day or month, regardless of its sales volume.
"""
