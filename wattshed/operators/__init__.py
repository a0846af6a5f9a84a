"""DataFrame transformations for the bronze, silver and gold layers. None of them writes output."""
