"""Tables that loads write to."""
