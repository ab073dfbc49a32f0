"""I/O for landed exports and for the tables, stages and snapshots shared between jobs."""
