"""DataFrame-to-DataFrame building blocks that the jobs compose."""
