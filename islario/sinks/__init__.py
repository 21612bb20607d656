"""Writers for overwritten results, quarantined rows, upsert tables and published editions."""
