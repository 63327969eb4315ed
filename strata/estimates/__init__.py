"""Reports that use mergeable sketches where exact aggregation would shuffle every key."""
