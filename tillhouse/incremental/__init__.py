"""Tables that are updated incrementally from new file drops instead of being fully rebuilt."""
