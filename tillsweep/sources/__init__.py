"""I/O for input tables, settings, the job store and text documents."""
