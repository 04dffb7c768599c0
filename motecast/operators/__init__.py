"""Generic ``DataFrame -> DataFrame`` operators for keyed sensor time series.

They take column names as arguments and expect missing values as null, not NaN. Each stays
distributed even when the keys are heavily skewed.
"""
