"""DataFrame transformations. Operators take and return DataFrames; only plans write results."""
