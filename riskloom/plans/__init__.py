"""Multi-step jobs that publish tables: the profile table, its checks and its incremental refresh."""
