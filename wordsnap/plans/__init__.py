"""Named end-to-end jobs that read a folder of input tables."""
