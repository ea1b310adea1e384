"""DataFrame -> DataFrame operators for each warehouse layer."""
