"""DataFrame -> DataFrame operators over panels keyed by (symbol, ts)."""
