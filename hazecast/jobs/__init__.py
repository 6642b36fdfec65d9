"""Job entry points. Each takes a session and an input folder, writes to `output` if given, and returns a DataFrame."""
