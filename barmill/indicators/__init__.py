"""Technical indicators, computed per ticker with window functions."""
