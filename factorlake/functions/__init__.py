"""Column expressions used across the jobs (see :mod:`factorlake.functions.scalars`)."""
