"""Jobs over a data root: each reads the landed tables and returns a result DataFrame."""
