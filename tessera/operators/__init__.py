"""DataFrame-to-DataFrame operators.

Each operator takes DataFrames and column names and returns a lazy
DataFrame; only bounded state (levels, vocabularies, small matrices) is
ever brought to the Spark driver.
"""
