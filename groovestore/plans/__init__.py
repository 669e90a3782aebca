"""Jobs: the load, its checks, and the reports over the store."""
