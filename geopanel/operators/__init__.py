"""DataFrame -> DataFrame building blocks over region-by-day panels."""
