"""Jobs that derive merges, change history and restatements from successive full snapshots."""
