"""DataFrame-to-DataFrame operators of the monthly pricing run."""
