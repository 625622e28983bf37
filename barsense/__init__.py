"""barsense: market bars and text sentiment analytics on Spark DataFrames.

The library turns landed price bars, social posts, news headlines and broker
payloads into clean panels, technical indicators, feature tables, models,
evaluation reports and price forecasts.  Every operator is a
``DataFrame -> DataFrame`` transformation that processes all symbols at once;
the jobs in :mod:`barsense.plans` wire them to tables stored under a folder.
"""

__version__ = "0.1.0"
