"""DataFrame -> DataFrame operators for both domains."""
