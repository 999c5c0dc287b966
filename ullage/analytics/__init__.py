"""Analytics jobs over samples, readings and the event report."""
