"""DataFrame-to-DataFrame operators of the keyword and event analytics."""
