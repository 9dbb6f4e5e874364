"""Output sinks. None of them overwrites or deletes previously stored data."""
