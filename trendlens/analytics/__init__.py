"""Analytics beyond the six reports, implemented as transformations of snapshot DataFrames."""
