"""Hand history analytics, implemented as DataFrame transformations."""
