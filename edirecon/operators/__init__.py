"""DataFrame-to-DataFrame steps of the two import jobs and their views."""
