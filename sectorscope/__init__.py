"""Sector analytics for equity markets on Spark.

From raw daily bars of two vendor feeds and a symbol-to-sector mapping, the
library computes clean bars, returns, moving averages, volatility, Sharpe
ratios, cross-sector correlations, rankings, risk measures and trend
signals, together with the ingestion, data-quality checks, marts and exports
around them.  Everything is a DataFrame transformation; the ready-to-run jobs
live in :mod:`sectorscope.jobs`.
"""

__version__ = "0.1.0"
