"""DataFrame -> DataFrame steps of the compensation workload."""
