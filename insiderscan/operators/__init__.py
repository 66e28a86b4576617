"""DataFrame -> DataFrame operators for every stage of the filing pipeline."""
