"""Reports and models over the recorded traffic."""
