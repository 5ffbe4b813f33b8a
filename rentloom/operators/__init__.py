"""DataFrame transformations: cleaning, profiling, joins and features."""
