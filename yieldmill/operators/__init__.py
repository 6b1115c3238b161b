"""Generic DataFrame operators for keyed time series and cross-sectional data."""
