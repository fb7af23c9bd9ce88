"""Output sinks. Every write goes to a new folder and is committed atomically."""
