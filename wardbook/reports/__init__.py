"""The nine standard reports, each returning the data for one chart."""
