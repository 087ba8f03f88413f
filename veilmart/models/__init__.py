"""The staging model built on the persons table, and its downstream marts.

A ``scope`` argument lists additional grouping columns. Results are computed separately for each
group, for example to process the tables of many fetch runs at once.
"""
