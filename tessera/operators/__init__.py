"""DataFrame-to-DataFrame building blocks of the flight and document jobs."""
