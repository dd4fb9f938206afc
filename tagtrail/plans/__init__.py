"""Jobs that compose the operators over a folder of input tables and write reports."""
