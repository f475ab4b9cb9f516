"""wattline: Spark jobs for electricity generation and day-ahead price time series.

The library turns recorded market-data responses into typed fact tables and
answers daily and hourly questions about solar share, estimated revenue and
peak production. Every operator is a function from DataFrames to DataFrames;
I/O lives in :mod:`wattline.sources`, multi-stage jobs in :mod:`wattline.plans`
and continuous variants in :mod:`wattline.streaming`.
"""

__all__ = ["session", "schemas"]
