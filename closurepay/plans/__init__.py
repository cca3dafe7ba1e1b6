"""Named jobs and the scheduled daily run."""
