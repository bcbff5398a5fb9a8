"""DataFrame-to-DataFrame building blocks of the analytics and continuation jobs."""
