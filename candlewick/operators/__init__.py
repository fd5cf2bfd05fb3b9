"""DataFrame -> DataFrame operators, for batch tables and streams alike."""
