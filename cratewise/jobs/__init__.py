"""Jobs that write to a warehouse. Each stages its writes and commits them atomically, so it is safe to rerun."""
