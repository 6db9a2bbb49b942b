"""ticklake: market time-series analytics on Spark DataFrames.

Bars, quotes and model scores for many instruments are held in long
DataFrames keyed by series.  Every operator is a lazy ``DataFrame -> DataFrame``
function; only writers and model fits run actions.
"""

__version__ = "0.1.0"
