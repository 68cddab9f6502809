"""Input tables, their declared schemas and the daily account shard loader."""
