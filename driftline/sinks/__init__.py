"""Writers for archives, partitioned tables, routed outputs and key-value snapshots."""
