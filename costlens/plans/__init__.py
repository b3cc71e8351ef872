"""The mart's models and reports, each a function of DataFrames."""
