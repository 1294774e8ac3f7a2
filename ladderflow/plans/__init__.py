"""Report plans over the reporting view, and the jobs that rebuild or refresh stored tables."""
