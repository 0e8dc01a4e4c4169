"""Migration planning from catalogs and logs that are themselves large tables."""
